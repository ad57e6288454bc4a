"""Test trigram profiles against a reference implementation, and predictions on held-out texts."""

import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rxshelf.llm.language import bundle_trigrams, train_language_prototypes, letter_bits
from tests.llm.support import make_documents_df, prose
from tests.support import assert_same_rows, values

ALPHABETS = {
    "aa": "aeeeiotnsrh",
    "bb": "aeiouuutnsrhé",
    "cc": "абвгдеж",
    "dd": "字文語言話",
}


def predict_languages(documents_df, prototypes):
    return documents_df.select("doc_id", prototypes.identify().alias("it")).select(
        "doc_id", "it.*"
    )


def profile(text):
    code_points = [ord(c) if c.isalpha() else ord(" ") for c in f" {text.lower()} "]
    vectors = 1 - 2 * letter_bits(np.array(code_points), 128).astype(int)
    trigram_vectors = (
        np.roll(vectors[:-2], 2, axis=1)
        * np.roll(vectors[1:-1], 1, axis=1)
        * vectors[2:]
    )
    return trigram_vectors[np.array(code_points[1:-1]) != ord(" ")].sum(axis=0)


def test_bundle_equals_sum_of_bound_rotated_letter_vectors():
    texts = ["Ab, é3字", "", prose(random.Random(1), 400), "a"]
    expected = [
        profile(texts[0]) + profile(texts[3]),
        profile(texts[1]),
        profile(texts[2]),
    ]
    assert (
        bundle_trigrams(pa.array(texts), np.array([0, 1, 2, 0]), 128) == expected
    ).all()


@pytest.mark.parametrize("n_letters", [0, 20, 2000])
def test_common_and_rare_trigram_sums_are_exact_across_alphabet_sizes(n_letters):
    rng = random.Random(3)
    alphabet = [*" 7.", *map(chr, range(ord("一"), ord("一") + n_letters))]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(900))) for _ in range(60)]
    texts += [texts[0], "", alphabet[-1] * 70_000, ""]
    assert (
        bundle_trigrams(pa.array(texts), np.arange(len(texts)), 128)
        == [*map(profile, texts)]
    ).all()


def test_bundling_rare_trigrams_has_bounded_peak_memory():
    rng, dimensions = random.Random(4), 2048
    texts = pa.array(
        ["".join(rng.choices(string.ascii_lowercase, k=40)) for _ in range(32)]
    )
    tracemalloc.start()
    try:
        profiles = bundle_trigrams(texts, np.arange(len(texts)), dimensions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * profiles.nbytes


def test_classifies_held_out_texts_regardless_of_partitioning(spark):
    rng = random.Random(2)
    languages = rng.choices(list(ALPHABETS), [6, 2, 1, 1], k=400)
    rows = [
        (n, prose(rng, 60, ALPHABETS[lang]), lang) for n, lang in enumerate(languages)
    ]
    prototypes = train_language_prototypes(make_documents_df(spark, rows[:300]))
    predictions_df = predict_languages(make_documents_df(spark, rows[300:]), prototypes)
    assert_same_rows(predictions_df.drop("score"), list(enumerate(languages))[300:])
    assert all(0 < score <= 1 for score in values(predictions_df, "score"))
    assert (
        train_language_prototypes(make_documents_df(spark, rows[:300], 1)).vectors
        == prototypes.vectors
    ).all()


def test_prediction_depends_on_letter_order_and_breaks_ties_alphabetically(spark):
    train_df = make_documents_df(
        spark, [(1, "abc abc", "z"), (2, "cba", "y"), (3, "ABC", "x")]
    )
    predictions_df = predict_languages(train_df, train_language_prototypes(train_df))
    assert_same_rows(predictions_df, [(1, "x", 1.0), (2, "y", 1.0), (3, "x", 1.0)])
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_prototypes(train_df, max_languages=2)


def test_handles_edge_case_rows(odd_documents):
    predictions_df = predict_languages(
        odd_documents, train_language_prototypes(odd_documents)
    )
    assert predictions_df.count() == odd_documents.count()
    assert_same_rows(
        predictions_df.where("lang_pred = 'und'"), [(n, "und", 0.0) for n in (1, 2, 3)]
    )
    assert {(None, "fr"), (5, "en"), (-(2**63), "de")} < {
        *values(predictions_df, "doc_id", "lang_pred")
    }


def test_handles_empty_inputs(no_documents, odd_documents):
    empty_prototypes = train_language_prototypes(no_documents)
    assert set(
        values(predict_languages(odd_documents, empty_prototypes), "lang_pred")
    ) == {"und"}
    assert predict_languages(no_documents, empty_prototypes).isEmpty()
