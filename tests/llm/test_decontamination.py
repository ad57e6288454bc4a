"""Test multi-pattern matching against a brute-force sliding-window search."""

import pickle
import random

import pyarrow as pa
import pytest

from rxshelf.llm import decontamination, wu_manber
from rxshelf.llm.decontamination import drop_contaminated, find_contamination
from rxshelf.llm.texts import PUNCTUATION_FOLDING, Words, split_words
from tests.llm.support import (
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, physical_plan, values

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def make_matcher(patterns):
    words = split_words(pa.array(patterns), PUNCTUATION_FOLDING)
    return wu_manber.Matcher(words, words.offsets[:-1], words.counts)


def find_matches_brute_force(text, items, window):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        width = min(window, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        ]
        for i in range(len(words)):
            if words[i : i + width] in ngrams:
                hit_positions |= set(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 1000], ids=["one shard", "several shards"]
)
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbcdé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(n, make_text(rng.choice([0, 3, 4, 5, 7, 20]))) for n in range(30)] + [
        (30, "rare")
    ]
    texts = [
        make_text(rng.randint(0, 300)) + rng.choice(items)[1][2:] for _ in range(60)
    ]
    rows = [*enumerate([*texts, "a rare word"]), (0, texts[0])]
    results = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window=6,
        shard_bytes=shard_bytes,
    ).collect()
    assert sorted(row.doc_id for row in results) == sorted(doc_id for doc_id, _ in rows)
    for row in results:
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == find_matches_brute_force(
            rows[row.doc_id][1], items, 6
        )
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        assert row.n_hit == len(hit_positions)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rows = enumerate(
        ["the answer " + "x " * 38, "the answer " + "x " * 39, "x the", "answer"], 1
    )
    documents_df = make_documents_df(spark, rows, 1)
    benchmark_df = make_benchmark_df(spark, [(1, "The answer?")])
    assert sorted(values(drop_contaminated(documents_df, benchmark_df), "doc_id")) == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 40], ids=["one shard", "several shards"]
)
def test_rows_with_duplicate_ids_are_filtered_independently(spark, shard_bytes):
    clean_rows = [(1, "clean"), (None, "clean"), (2, None), (3, "one " + "x " * 39)]
    contaminated_rows = [(1, "one"), (None, "two"), (4, "one two three " + "x " * 57)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = make_benchmark_df(spark, [(1, "one"), (2, "two"), (3, "three")])
    clean_df = drop_contaminated(documents_df, benchmark_df, shard_bytes=shard_bytes)
    assert clean_df.dtypes == documents_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    clean_df = drop_contaminated(documents_df, make_benchmark_df(spark, [(1, "1")]))
    plan = physical_plan(clean_df)
    assert plan.count("over_slices(") == 1 and "Exchange" not in plan
    assert sorted(values(clean_df, "doc_id")) == [0, 2]


def test_serialized_matcher_is_under_ten_times_benchmark_size():
    rng = random.Random(3)
    instruction = prose(rng, 13)
    texts = [f"{instruction} {prose(rng, 200)}" for _ in range(2000)]
    items = pa.table({"item_id": range(len(texts)), "text": texts})
    matcher = decontamination._NgramMatcher(items, 13)
    assert len(pickle.dumps(matcher)) < 10 * items.nbytes
    prefix_matches, suffix_matches = (
        matcher(pa.array([instruction, texts[1234][-400:]]))
        .field("item_ids")
        .to_pylist()
    )
    assert (prefix_matches, suffix_matches) == (list(range(2000)), [1234])


def test_shift_table_skips_most_words(monkeypatch):
    rng = random.Random(2)
    probed_positions = []
    original_block_keys = wu_manber._block_keys
    patterns = [prose(rng, 13) for _ in range(50)]
    matcher = make_matcher(patterns)
    monkeypatch.setattr(
        wu_manber,
        "_block_keys",
        lambda *args: probed_positions.extend(args[1]) or original_block_keys(*args),
    )
    text = f"{prose(rng, 10_000)} {patterns[7]} {prose(rng, 10_000)}"
    [(starts, pattern_ids)] = matcher.find(
        split_words(pa.array([text]), PUNCTUATION_FOLDING)
    )
    assert (list(starts), list(pattern_ids)) == ([10_000], [7])
    assert len(probed_positions) < 20_000 / 8


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(Words, "hashes", lambda words: original_hashes(words) * 0)
    matcher = make_matcher(["a b", "b c"])
    [(starts, pattern_ids)] = matcher.find(
        split_words(pa.array(["a c b c"]), PUNCTUATION_FOLDING)
    )
    assert (list(starts), list(pattern_ids)) == ([2], [1])


def test_handles_edge_case_rows(spark, odd_documents):
    items = [
        (1, None),
        (2, " "),
        (3, "w119998 w119999"),
        (3, "w119998 w119999"),
        (None, "no id"),
    ]
    benchmark_df = with_conflicting_columns(make_benchmark_df(spark, items))
    result_df = find_contamination(odd_documents, benchmark_df)
    assert result_df.count() == odd_documents.count()
    assert_same_rows(
        result_df.where("n_hit > 0").select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [(4, 120_000, 2, [3], False), (None, 6, 2, [], True)],
    )
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert_same_rows(clean_df, odd_documents.where("doc_id IS NOT NULL"))


def test_handles_empty_inputs(spark, no_documents):
    assert find_contamination(
        no_documents, make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        spark.sql("SELECT 1 doc_id, 'a' text"), make_benchmark_df(spark, [])
    )
    assert values(result_df) == [(1, 1, [], [], 0, False)]
    assert "Exchange" not in physical_plan(result_df)
