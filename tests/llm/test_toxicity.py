"""Test the toxicity classifier on held-out texts. The toxic terms are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rxshelf.llm import toxicity
from rxshelf.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import (
    LONG_TEXT,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

TOXIC_TERMS = ["zorgwit", "Zorgface", "fluxhog", "qu*gjaw"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(2)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        f"{prose(rng, rng.randint(1, 200))} {rng.choice(TOXIC_TERMS) * (n % 5 == 0)}, {prose(rng, 9)}"
        for n in range(700)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(500)])
    return train_toxicity(make_documents_df(spark, enumerate(corpus)), labels_df)


def test_classifies_held_out_texts_correctly(spark, corpus, model):
    held_out_df = make_documents_df(spark, list(enumerate(corpus))[500:])
    non_toxic_ids = sorted(values(drop_toxic(held_out_df, model), "doc_id"))
    assert non_toxic_ids == [n for n in range(500, 700) if n % 5]


def test_features_are_scaled_by_their_log_count_ratio(corpus, model):
    [bucket] = {*toxicity._extract_hashed_ngrams(pa.array(["azorga"]), [4])[1]} & {
        *model.features.buckets
    }
    doc_frequency = sum("zorg" in text.lower() for text in corpus[:500])
    smoothing = toxicity._SMOOTHING_TEXTS / 500
    [ratio] = model.features.ratios[model.features.buckets == bucket]
    assert ratio == pytest.approx(
        math.log((doc_frequency / 100 + smoothing) / smoothing), abs=0.15
    )


def test_ngrams_do_not_cross_word_or_text_boundaries():
    row_indices, _ = toxicity._extract_hashed_ngrams(
        pa.array(["Ab, ab c", "", "abcd"]), [3, 4, 5]
    )
    # Row 0: " ab", "ab ", " ab " and " c ". Row 2: four 3-grams, three 4-grams and two 5-grams.
    assert list(row_indices) == [0] * 4 + [2] * 9


@pytest.mark.parametrize("n_texts", [1023, 1024, 1025])
def test_feature_lookup_returns_exactly_the_matching_ngrams(n_texts):
    rng, sizes = random.Random(2), [3, 5]
    texts = [prose(rng, 5) for _ in range(n_texts)]
    ngrams_per_text = [
        set(toxicity._extract_hashed_ngrams(pa.array([text]), sizes)[1].tolist())
        for text in texts
    ]
    # Buckets adjacent to a feature also pass the prefilter, so this exercises false positives.
    buckets = np.unique([bucket | 1 for ngrams in ngrams_per_text for bucket in ngrams])
    features = toxicity.NgramFeatures(sizes, buckets, np.ones(len(buckets)))
    feature_indices, offsets = features.held_by(pa.array(texts))
    actual = [
        set(text_buckets)
        for text_buckets in np.split(buckets[feature_indices], offsets[1:-1])
    ]
    assert actual == [
        {bucket for bucket in ngrams if bucket % 2} for ngrams in ngrams_per_text
    ]


def test_scores_edge_case_rows_without_truncation(spark, odd_documents, model):
    toxic_variant_df = with_conflicting_columns(
        make_documents_df(spark, [(7, f"{LONG_TEXT} ZORGWITS!")])
    )
    assert_same_rows(
        drop_toxic(odd_documents.union(toxic_variant_df), model), odd_documents
    )
    blank_scores_df = odd_documents.where("doc_id IN (1, 2, 3)").select(
        model.score().alias("p")
    )
    assert values(blank_scores_df, "p") == pytest.approx(
        [1 / (1 + math.exp(-model.intercept))] * 3
    )


def test_training_on_edge_case_rows_learns_only_class_prior_of_distinct_texts(
    spark, odd_documents
):
    labels = [(1, 0), (2, 0), (3, None), (4, 0), (6, 1), (6, 0), (None, 1), (404, 1)]
    trained_model = train_toxicity(
        odd_documents, make_labels_df(spark, labels).selectExpr("*", "0 text")
    )
    scores = values(odd_documents.select(trained_model.score().alias("p")), "p")
    assert scores == pytest.approx([1 / 4] * odd_documents.count())


def test_empty_training_set_gives_zero_scores(spark, no_documents, odd_documents):
    untrained_model = train_toxicity(no_documents, make_labels_df(spark, []))
    assert set(values(odd_documents.select(untrained_model.score()))) == {(0,)}
    assert drop_toxic(no_documents, untrained_model).isEmpty()
