"""Wu-Manber multi-pattern search (1994), applied to words instead of characters.

A cursor hashes the block of words ending at its position. The shift table gives the distance it can
skip before that block could align with any pattern. When the shift is 0, the block's bucket lists
the patterns ending with it, and those candidates are compared with the text word by word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxshelf.llm.arrays import bounded_slices, splitmix64, concat_ranges
from rxshelf.llm.texts import Words

# Each chunk of this many words gets its own cursor, so numpy can vectorize the skip loop.
_WORDS_PER_CURSOR = 128
_COMPARISON_BATCH_SIZE = 2**20


class WordSequence(NamedTuple):
    """A word sequence, with hashes for shift lookups and spellings for exact verification."""

    hashes: np.ndarray
    spellings: pa.Array


class _ShiftTables(NamedTuple):
    """Shift table and sorted suffix buckets built from the last `span` words of each pattern."""

    span: int
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray
    patterns: np.ndarray


class Matcher:
    """Finds all occurrences of the patterns defined by `starts` and `lengths` within `words`.

    Patterns may overlap, so a text's sliding windows need no more word storage than the text.
    The shortest pattern bounds the maximum shift, so tables are built per power-of-two length
    bucket. This keeps a one-word pattern from slowing down the search for long ones.
    """

    def __init__(self, words: Words, starts: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int32)
        self._starts = starts.astype(np.int32)
        self._words = WordSequence(words.hashes(), words.spellings())
        exponents = np.frexp(self.lengths)[1]
        self._tables = [
            self._build(np.flatnonzero(exponents == exponent))
            for exponent in np.unique(exponents)
        ]

    def find(self, texts: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (start word indices, pattern indices)."""
        words = WordSequence(texts.hashes(), texts.spellings())
        for tables in self._tables:
            candidate_ends = _find_candidate_ends(words.hashes, tables)
            buckets = _block_keys(
                words.hashes, candidate_ends, tables.block, len(tables.shifts)
            )
            bucket_starts = np.searchsorted(tables.suffixes, buckets)
            bucket_sizes = (
                np.searchsorted(tables.suffixes, buckets, "right") - bucket_starts
            )
            text_starts = texts.offsets[
                np.searchsorted(texts.offsets, candidate_ends, "right") - 1
            ]
            for batch in bounded_slices(bucket_sizes, _COMPARISON_BATCH_SIZE):
                patterns = tables.patterns[
                    concat_ranges(bucket_starts[batch], bucket_sizes[batch])
                ]
                starts = (
                    np.repeat(candidate_ends[batch] + 1, bucket_sizes[batch])
                    - self.lengths[patterns]
                )
                within_text = starts >= np.repeat(
                    text_starts[batch], bucket_sizes[batch]
                )
                yield self._confirm(words, starts[within_text], patterns[within_text])

    def _build(self, patterns: np.ndarray) -> _ShiftTables:
        span = int(self.lengths[patterns].min())
        block = min(3, (span + 1) // 2)
        max_shift = min(span - block + 1, 255)
        size = 2 ** int(np.clip((8 * len(patterns)).bit_length(), 12, 28))
        last_words = self._starts[patterns] + self.lengths[patterns] - 1
        shifts = np.full(size, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            shifts[_block_keys(self._words.hashes, last_words - shift, block, size)] = (
                shift
            )
        suffixes = _block_keys(self._words.hashes, last_words, block, size)
        order = np.argsort(suffixes)
        return _ShiftTables(
            span, block, shifts, suffixes[order], patterns[order].astype(np.int32)
        )

    def _confirm(
        self, words: WordSequence, starts: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidates by first-word hash, then verify that every word matches exactly."""
        is_match = words.hashes[starts] == self._words.hashes[self._starts[patterns]]
        starts = starts[is_match]
        patterns = patterns[is_match]
        for position in range(self.lengths[patterns].max(initial=0)):
            offset = np.minimum(position, self.lengths[patterns] - 1)
            expected = self._words.spellings.take(self._starts[patterns] + offset)
            is_match = np.asarray(
                pc.equal(words.spellings.take(starts + offset), expected)
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns


def _block_keys(
    hashes: np.ndarray, last_words: np.ndarray, block: int, size: int
) -> np.ndarray:
    """Return the hash table slot of the block ending at each index in `last_words`."""
    keys = hashes[last_words]
    for offset in range(1, block):
        keys = splitmix64(keys) + hashes[last_words - offset]
    return (keys & np.uint64(size - 1)).astype(np.int64)


def _find_candidate_ends(hashes: np.ndarray, tables: _ShiftTables) -> np.ndarray:
    """Return the word indices where a pattern may end: scanned positions with a shift of 0."""
    cursors = np.arange(tables.span - 1, len(hashes), _WORDS_PER_CURSOR)
    limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(hashes))
    candidate_ends = [cursors[:0]]
    while len(cursors):
        shifts = tables.shifts[
            _block_keys(hashes, cursors, tables.block, len(tables.shifts))
        ]
        candidate_ends.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidate_ends)
