"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rxshelf.llm import jaccard
from rxshelf.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from rxshelf.llm.segment_index import _ChunkIndex
from rxshelf.llm.segments import PartitionScheme, BandAssignments, allocate_probes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, settings


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randint(0, len(words))
        words[start : start + rng.randint(0, 2)] = prose(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters of varying text length by chaining small random edits."""
    rng, texts = random.Random(seed), []
    boilerplate = prose(rng, 25)
    for length in [1, 3, 4, 6, 9, 12, 20, 30, 45, 70, 110, 170, 260]:
        cluster = [prose(rng, length) + rng.choice(["", f"\n{boilerplate}"])]
        for _ in range(14):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + length // 50)
                )
            )
        texts += [*cluster, cluster[0].upper(), prose(rng, length)]
    rng.shuffle(texts)
    return texts


def find_similar_pairs_brute_force(texts, width, threshold):
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    candidates = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    return shingles, [
        pair for pair in candidates if Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def expected_groups(texts, width, threshold):
    shingles, pairs = find_similar_pairs_brute_force(texts, width, threshold)
    labels = list(range(len(texts)))
    for a, b, *_ in pairs:
        low, high = sorted([labels[a], labels[b]])
        if low < high:
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label) for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8, 0.85, 1.0])
@pytest.mark.parametrize("width", [1, 4])
def test_similar_documents_probe_each_others_posting_lists(width, threshold):
    texts = generate_near_duplicates(width)
    chunk = pa.table(
        {"doc_id": range(len(texts)), "rank": [0] * len(texts), "text": texts}
    )
    probe_plans = (
        _ChunkIndex(chunk, PartitionScheme(width, threshold)).probes().to_pylist()
    )
    probe_plans = {plan["doc_id"]: plan for plan in probe_plans}
    _, pairs = find_similar_pairs_brute_force(texts, width, threshold)
    assert pairs and len(probe_plans) < len(texts)
    for a, b, *_ in pairs:
        assert set(probe_plans[a]["probes"]) & set(probe_plans[b]["listed"])
        assert set(probe_plans[b]["probes"]) & set(probe_plans[a]["listed"])


def test_probe_allocation_prefers_two_cheap_steps_over_long_posting_list():
    assignments = BandAssignments(*map(np.array, ([0], [False], [0], [4], [2])))
    allocation = allocate_probes(
        assignments, np.array([900, 0, 5, 900]), np.array([0, 1, 70, 0])
    )
    assert list(allocation) == [0, 2, 1, 0]


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicates(7)
    groups_df = find_similar_groups(make_documents_df(spark, enumerate(texts)), 4, 0.85)
    assert_same_rows(groups_df, expected_groups(texts, 4, 0.85))


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    texts = generate_near_duplicates(8)
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, enumerate(texts))
    )
    representatives = [
        texts.index(text) if text else doc_id for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        members_df.select("doc_id", "representative"), list(enumerate(representatives))
    )
    _, expected_pairs = find_similar_pairs_brute_force(texts, 5, 0.8)
    assert_same_rows(
        pairs_df, [pair for pair in expected_pairs if {*pair[:2]} <= {*representatives}]
    )


@pytest.fixture
def requested(monkeypatch):
    """Record the request count of each verification pass, using blocks of about 50 documents."""
    request_counts = []
    original_verify = jaccard._SimilarityJoin._verify

    def count_and_verify(join, requests, blocks):
        request_counts.append(requests.count())
        return original_verify(join, requests, blocks)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verify", count_and_verify)
    for size_constant in ("_CHUNK", "_BLOCK", "_REQUESTS"):
        monkeypatch.setattr(jaccard, size_constant, 8_000)
    return request_counts


def test_large_group_is_partitioned_without_all_pairs_comparison(
    spark, strained, requested
):
    rng = random.Random(9)
    original = prose(rng, 150)
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 3, 4]))
        for _ in range(500)
    ]
    groups_df = find_similar_groups(make_documents_df(spark, enumerate(texts)), 4, 0.85)
    assert_same_rows(groups_df, expected_groups(texts, 4, 0.85))
    assert sum(requested) < 4 * len(texts)


def test_leader_near_misses_are_not_compared_with_entire_group(spark, requested):
    rng = random.Random(10)
    words = prose(rng, 150).split()

    def replace_words(n_words):
        positions = rng.sample(range(5, 145), n_words)
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(words)
        )

    # Texts that differ by three replacements meet the similarity threshold; four fall below it.
    texts = [replace_words(2) for _ in range(400)] + [
        replace_words(1) for _ in range(200)
    ]
    groups_df = find_similar_groups(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(groups_df, expected_groups(texts, 5, 0.8))
    _, second_pass_requests, final_pass_requests = requested
    assert final_pass_requests < second_pass_requests


@pytest.mark.parametrize(("tasks", "copies"), [(3, 4), (12, 16)])
def test_blocks_are_replicated_by_task_share_only_when_cost_effective(
    spark, tasks, copies
):
    schema = "block long, doc_id long, n_shingles long"
    # Block 0 is small, block 1 is as large as its requests combined, and block 2 has no requests.
    blocks = [(0, -1, 10, -1), (1, -2, 2000, -2), (2, -3, 10, -3)]
    blocks = spark.createDataFrame(blocks, f"{schema}, stands_for long")
    requests_df = spark.createDataFrame(
        [(min(n // 100, 1), n, 10) for n in range(300)], schema
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        salted_pdf = jaccard._salt_and_replicate_blocks(requests_df, blocks).toPandas()
    requests_pdf = salted_pdf[salted_pdf.doc_id >= 0]
    replicas_pdf = salted_pdf[salted_pdf.doc_id < 0]
    assert replicas_pdf.block.value_counts().to_dict() == {0: copies, 1: 1}
    assert sorted(requests_pdf.merge(replicas_pdf[["block", "copy"]]).doc_id) == list(
        range(300)
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    extra_rows = [
        (7, f"{LONG_TEXT} end"),
        (6, "shorter"),
        (8, REPEATED_TEXT),
        (9, None),
    ]
    boundary_rows = [
        (10, "a b c d e f g h"),
        (11, "a b c d e f g h i"),
        (12, "b c d e f g h"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + extra_rows + boundary_rows)
    )
    assert_same_rows(
        find_similar_groups(documents_df),
        [
            (-(2**63), 1, -(2**63)),
            *((doc_id, 0, doc_id) for doc_id in (1, 2, 3, 9)),
            *[(4, 119_996, 4), (7, 119_997, 4), (5, 1, 5), (6, 26, 6), (8, 26, 6)],
            *[(10, 4, 10), (11, 5, 10), (12, 3, 12)],
        ],
    )
    representatives_df = documents_df.where(
        "doc_id IS NULL OR doc_id NOT IN (7, 8, 11)"
    )
    expected_df = representatives_df.where("NOT text <=> 'shorter'").distinct()
    assert_same_rows(drop_near_duplicates(documents_df), expected_df)


def test_handles_empty_input(no_documents):
    assert find_similar_groups(no_documents).isEmpty()


def test_rejects_threshold_too_low_for_banding():
    with pytest.raises(ValueError, match="threshold"):
        PartitionScheme(4, 0.3)
