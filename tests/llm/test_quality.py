"""Test text statistics against plain Python, and robust distances against a NumPy reference."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rxshelf.llm.mcd import chi_square_cdf, chi_square_quantile, with_robust_distances
from rxshelf.llm.quality import assess_quality, text_statistics
from tests.llm.support import make_documents_df, prose
from tests.support import assert_same_rows, physical_plan


def compute_reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    word_chars = "".join(words)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        len(word_chars),
        sum(character in "#*$%&|<>" for character in text),
        sum(map(str.isupper, text)),
        sum(not character.isalpha() for character in word_chars),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a\n", "A ", "é#\t", "😀\xa0<\r\n", " \n"]
    texts = [
        "".join(rng.choices(fragments, [20, 4, 2, 1, 1, 1], k=n % 60))
        for n in range(300)
    ]
    stats_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "s", text_statistics("text")
    )
    expected = [
        (n, *compute_reference_statistics(text)) for n, text in enumerate(texts)
    ]
    assert_same_rows(stats_df.select("doc_id", "s.*"), expected)
    assert "Python" not in physical_plan(stats_df)


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def compute_reference_distances(points, support_fraction):
    """Compute reweighted MCD distances, running all concentration steps on every random start."""
    rng = np.random.default_rng(0)
    dof = points.shape[1]

    def squared_mahalanobis(subset, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dof), dof + 2
        )
        centered = points - subset.mean(axis=0)
        precision = np.linalg.inv(np.cov(subset.T, bias=True) * consistency_factor)
        return np.einsum("ij,jk,ik->i", centered, precision, centered)

    subsets = [rng.choice(points, 6, replace=False) for _ in range(12)]
    for _ in range(12):
        orderings = (
            np.argsort(squared_mahalanobis(subset, support_fraction))
            for subset in subsets
        )
        subsets = [
            points[order[: round(support_fraction * len(points))]]
            for order in orderings
        ]
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    inliers = points[
        squared_mahalanobis(best_subset, support_fraction)
        <= chi_square_quantile(0.975, dof)
    ]
    return np.sqrt(squared_mahalanobis(inliers, 0.975))


def test_detects_twenty_percent_multivariate_outliers_within_feature_ranges(
    spark, strained
):
    rng = np.random.default_rng(2)
    inliers = rng.multivariate_normal(
        [0, 0, 0], [[1, 0.95, 0], [0.95, 1, 0], [0, 0, 1]], 1600
    )
    points = np.vstack([inliers, rng.normal([1.5, -1.5, 0], 0.2, (400, 3))])
    pdf = pd.DataFrame(points, columns=["x", "y", "z"]).reset_index()
    input_pdf = pd.concat(
        [pdf.assign(group="a"), pdf.assign(group=None, x=50 - 3 * pdf.x)]
    )
    tolerances = dict.fromkeys("xyz", 0.001)
    result_pdf = with_robust_distances(
        spark.createDataFrame(input_pdf), ["group"], tolerances
    ).toPandas()
    expected = compute_reference_distances(points, 0.75)
    assert expected[1600:].min() > 6 > expected[:1600].max()
    for _, group in result_pdf.groupby("group", dropna=False):
        assert list(group.sort_values("index").distance) == pytest.approx(
            expected, 0.02, 0.02
        )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(3)

    def make_code():
        return prose(rng, 80).replace(" ", " | ")

    rows = [(n, prose(rng, 80), "en", "prose") for n in range(60)]
    rows += [(n, make_code(), "en", "code") for n in range(60, 120)]
    outliers = [
        (make_code(), "prose"),
        (prose(rng, 80).upper(), "prose"),
        (prose(rng, 80), "code"),
    ]
    rows += [(200 + n, text, "en", source) for n, (text, source) in enumerate(outliers)]
    repeated_phrase = prose(rng, 15)
    boundary_texts = [prose(rng, 20), prose(rng, 19)]
    boundary_texts += [
        f"{repeated_phrase} {prose(rng, n_filler)} {repeated_phrase}"
        for n_filler in (70, 69)
    ]
    rows += [
        (300 + n, text, "en", f"alone {n}") for n, text in enumerate(boundary_texts)
    ]
    assert_same_rows(
        assess_quality(make_documents_df(spark, rows))
        .where("NOT kept")
        .select("doc_id", "base_failed"),
        [(200, False), (201, False), (202, False), (301, True), (303, True)],
    )


def test_handles_edge_case_rows(odd_documents):
    assert_same_rows(
        assess_quality(odd_documents).select("doc_id", "n_words", "kept"),
        [
            *((doc_id, 0, False) for doc_id in (1, 2, 3)),
            *[(4, 120_000, True), (5, 1, False), (6, 30, True), (6, 30, True)],
            *[(None, 6, False), (-(2**63), 4, False)],
        ],
    )


def test_handles_empty_input(no_documents):
    assert assess_quality(no_documents).isEmpty()
