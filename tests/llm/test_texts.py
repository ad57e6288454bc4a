"""Test the NumPy kernels against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxshelf.llm.arrays import (
    bounded_slices,
    distinct_per_row,
    lengths_to_offsets,
    row_sums,
)
from rxshelf.llm.texts import (
    PUNCTUATION_FOLDING,
    WHITESPACE_FOLDING,
    per_text,
    split_words,
)
from tests.llm.support import words_of
from tests.support import values

TEXTS_STRATEGY = st.lists(
    st.text("aAb \t\n\x0b\x00\x1c_.É\xa0字😀", max_size=40), min_size=1, max_size=6
)
ROWS_STRATEGY = st.lists(st.lists(st.integers(0, 4), max_size=5), max_size=6)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    patterns = {
        WHITESPACE_FOLDING: r"[^\x20\x09-\x0D]+",
        PUNCTUATION_FOLDING: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for folding, pattern in patterns.items():
        words = split_words(pa.array(["sliced off", *texts])[1:], folding)
        expected = [words_of(text, pattern) for text in texts]
        actual = [word.decode() for word in words.spellings().to_pylist()]
        assert actual == sum(expected, []) and list(words.counts) == list(
            map(len, expected)
        )
        hashes = words.hashes().tolist()
        assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_words(pa.array(words), WHITESPACE_FOLDING).hashes())) == len(
        words
    )


@no_deadline
@given(ROWS_STRATEGY)
def test_ragged_array_row_sums_and_distinct_values(rows):
    flat = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    assert row_sums(flat, offsets).tolist() == list(map(sum, rows))
    distinct, distinct_offsets = distinct_per_row(flat, offsets)
    assert [
        distinct[start:end].tolist()
        for start, end in zip(distinct_offsets, distinct_offsets[1:])
    ] == [sorted({*row}) for row in rows]


def test_oversized_row_gets_its_own_slice():
    bounds = [
        (batch.start, batch.stop)
        for batch in bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_invalid_utf8_is_replaced_before_kernel_runs(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert values(
        invalid_df.select(per_text(lambda texts: texts, "string", "text"))
    ) == [("a�b",)]
