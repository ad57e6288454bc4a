"""Test the LLM queries on the sample corpus against SQL definitions or held-out documents."""

import re
from hashlib import sha256

import pandas as pd
import pytest

from rxshelf.llm import queries
from rxshelf.llm.identifiers import find_identifiers
from rxshelf.operators.parallel import map_concurrently
from tests.support import assert_matches_sql_definition


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return the result of every query, running them concurrently to save time."""
    public_queries = [
        query
        for name, query in vars(queries).items()
        if getattr(query, "__module__", None) == queries.__name__ and name[0] != "_"
    ]
    return map_concurrently(
        spark, public_queries, lambda query: query(spark, sample_dir).toArrow()
    )


@pytest.fixture
def beside_input(results, sample_dir):
    """Return a function that joins a query's result to the input documents and labels."""
    documents, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )

    def join_with_input(query):
        result_pdf = results[query].to_pandas()
        assert sorted(result_pdf.doc_id) == sorted(documents.doc_id)
        return result_pdf.merge(documents).merge(labels, how="left")

    return join_with_input


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.similar_documents]
)
def test_query_matches_sql_definition(results, sample_dir, query):
    assert_matches_sql_definition(results[query], query, sample_dir)


def test_source_mixture_token_shares_match_weights(results):
    mixture_pdf = results[queries.source_mixture].to_pandas()
    by_source = mixture_pdf.groupby("source").agg(
        {"n_tokens": "sum", "weight": "first"}
    )
    assert 0 < mixture_pdf.exponent[0] < 1
    assert list(by_source.n_tokens / mixture_pdf.n_tokens.sum()) == pytest.approx(
        list(by_source.weight), 0.1
    )


def test_personal_data_lists_identifiers_before_terms(beside_input):
    result_pdf = beside_input(queries.personal_data)
    assert result_pdf.n_term.sum() > 0
    for row in result_pdf.itertuples():
        base_spans = ",".join(
            "{}:{}:{}".format(*mention) for mention in find_identifiers(row.text)
        )
        assert row.base_sha256 == sha256(base_spans.encode()).hexdigest()
        assert re.fullmatch(rf"{base_spans}(,term:\d+:\d+){{{row.n_term}}}", row.spans)


def test_toxic_documents_score_higher(beside_input):
    result_pdf = (
        beside_input(queries.toxicity_scores).query("held_out").dropna(subset="toxic")
    )
    means = result_pdf.groupby("toxic").score.mean()
    assert (result_pdf.predicted == result_pdf.toxic).mean() > 0.93 and means[
        1
    ] > 5 * means[0]


def test_language_predictions_match_held_out_labels(beside_input):
    result_pdf = beside_input(queries.language_predictions).query("held_out")
    assert (result_pdf.lang_pred == result_pdf.lang).mean() > 0.98


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    beside_input,
):
    result_pdf = beside_input(queries.quality_verdicts).query("~base_failed")
    keep_rates = result_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.3


def test_language_model_outperforms_unigram_baseline(beside_input):
    result_pdf = beside_input(queries.language_model_scores).query("held_out")
    assert result_pdf.base_score.sum() < result_pdf.score.sum() < 0
