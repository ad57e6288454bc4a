"""Test the mixing exponent against its definition, and sampled documents against source quotas."""

import math
import random

import numpy as np
import pytest

from rxshelf.llm.mixing import SourceSizes, mix_sources, plan_mixture
from tests.llm.support import make_documents_df
from tests.support import LOW_THRESHOLD_CONF, assert_same_rows, settings, values

SOURCE_SIZES = SourceSizes(np.array([100.0, 10_000.0]), np.array([2.0, 1.0]))


def generate_skewed_rows():
    rng = random.Random(1)
    sources = ["web"] * 700 + ["news"] * 200 + ["books"] * 60 + [None] * 40
    return [
        (n, "word " * rng.randint(1, 20), "en", source)
        for n, source in enumerate(sources)
    ]


def test_exponent_achieves_target_entropy():
    # An exponent of 0.5 weights the sources 10 : 10 : 100.
    entropy = 2 / 12 * math.log2(12) + 10 / 12 * math.log2(12 / 10)
    assert SOURCE_SIZES.exponent(10_200, entropy, max_epochs=99) == pytest.approx(0.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert SOURCE_SIZES.exponent(4_800, math.log2(3), max_epochs=4) == pytest.approx(
        0.5
    )


def test_unreachable_entropy_clamps_exponent_to_nearest_bound():
    assert (
        SOURCE_SIZES.exponent(10, 0, 4) == pytest.approx(1)
        and SOURCE_SIZES.exponent(10, 9, 4) < 1e-12
    )


def test_sampling_fills_quotas_epoch_by_epoch_regardless_of_partitioning(spark):
    options = {"target_entropy": 1.9, "max_epochs": 3, "block_documents": 16}
    mixture = plan_mixture(make_documents_df(spark, generate_skewed_rows()), **options)
    samples_pdf = mixture.draws.fillna("none").toPandas()
    sources = mixture.sources.fillna("none").collect()
    raw_weights = {row.source: row.source_tokens**mixture.exponent for row in sources}
    assert max(row.quota / row.source_tokens for row in sources) == pytest.approx(3)
    for row in sources:
        source_pdf = samples_pdf[samples_pdf.source == row.source]
        assert row.weight == pytest.approx(
            raw_weights[row.source] / sum(raw_weights.values())
        )
        assert abs(source_pdf.n_tokens.sum() - row.quota) <= 10
        assert not source_pdf.duplicated(["doc_id", "epoch"]).any()
        assert set(source_pdf.groupby("epoch").n_tokens.sum()[:-1]) <= {
            row.source_tokens
        }
        assert (
            abs(source_pdf.n_tokens[source_pdf.position < 0.3].sum() - 0.3 * row.quota)
            <= 10
        )
    ids_by_epoch = (
        samples_pdf[samples_pdf.source == "none"]
        .sort_values("position")
        .groupby("epoch")
        .doc_id
    )
    assert len({tuple(doc_ids) for _, doc_ids in ids_by_epoch}) == 3

    with settings(spark, LOW_THRESHOLD_CONF):
        repartitioned_mixture = plan_mixture(
            make_documents_df(spark, generate_skewed_rows()[::-1], 7), **options
        )
        assert_same_rows(repartitioned_mixture.draws, mixture.draws)


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="epochs"):
        plan_mixture(make_documents_df(spark, [(1, "two words")]), budget=9)


def test_handles_edge_case_rows(odd_documents):
    mixed_df = mix_sources(odd_documents, target_entropy=0, budget=2 * 120_071)
    non_blank_df = odd_documents.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 3)")
    expected_df = non_blank_df.union(non_blank_df)
    assert_same_rows(*(df.drop("epoch", "position") for df in (mixed_df, expected_df)))
    assert set(values(mixed_df, "epoch")) == {0, 1}


def test_handles_empty_input(no_documents):
    assert mix_sources(no_documents).isEmpty()
