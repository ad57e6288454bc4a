"""Task-local pigeonhole signatures for Jaccard joins (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in at most k elements. Sets in a size band hash their elements into the same
segments, of which there are more than k. If each segment gets a probe level of 0, 1 or 2 and the
levels sum to k + 1, some segment must differ in fewer elements than its level. Level 1 probes for
sets with an equal subset in the segment; level 2 also probes for those one deletion away.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxshelf.llm.arrays import (
    distinct_per_row,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
)
from rxshelf.llm.texts import WHITESPACE_FOLDING, split_words

_MAX_SET_SIZE = 2**31

# Wider bands need fewer secondary assignments, but give smaller sets more segments than they need.
_BAND_RATIO = Fraction(8, 5)


class BandAssignments(NamedTuple):
    """Assignments of sets to size bands.

    A set's size determines its primary band. If it could match a set in the band below, it also
    gets a secondary assignment there (`is_guest`). `allowances` holds the maximum number of
    elements in which a matching set can differ.
    """

    rows: np.ndarray
    is_guest: np.ndarray
    bands: np.ndarray
    n_segments: np.ndarray
    allowances: np.ndarray


class Signatures(NamedTuple):
    """Hashes of each band assignment's `subsets`, in order, and of their one-deletion variants."""

    visits: BandAssignments
    subsets: np.ndarray
    deletions: np.ndarray
    deleted_from: np.ndarray


class PartitionScheme:
    """The shingles, size bands and segments for one similarity threshold."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0.5 <= threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie from 0.5 to 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator()
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil((upper_bounds[-1] + 1) * max(_BAND_RATIO, 1 / self.threshold))
            )
        self._tops = np.array(upper_bounds)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with row offsets."""
        words = split_words(texts, WHITESPACE_FOLDING)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one with too few words still produces a single shingle.
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(words.offsets[-1] + padding * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        hashes = splitmix64(padded)
        for shift in range(1, self.shingle_words):
            hashes = splitmix64(hashes[:-1] + padded[shift:])
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return distinct_per_row(
            hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def spelled_shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's shingles as word tuples rather than hashes, for exact comparison."""
        words = text.encode().lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[shift:] for shift in range(width))))

    def visits(self, sizes: np.ndarray) -> BandAssignments:
        """Assign sets to bands by size. Two similar sets share the smaller one's primary band."""
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        primary_bands = np.searchsorted(self._tops, sizes)
        in_lower_band = (
            np.searchsorted(self._tops, -(-sizes * numer // denom)) < primary_bands
        )
        counts = (sizes > 0) * (1 + in_lower_band)
        rows = lengths_to_row_indices(counts)
        in_lower_band = concat_ranges(0, counts) > 0
        bands = primary_bands[rows] - in_lower_band
        max_match_sizes = np.where(
            in_lower_band, self._tops[bands], sizes[rows] * denom // numer
        )
        max_distances = (
            (sizes[rows] + max_match_sizes) * (denom - numer) // (denom + numer)
        )
        min_segments = self._tops[bands] * (denom - numer) // numer + 1
        # Extra segments let a set skip those that contain only common shingles.
        return BandAssignments(
            rows, in_lower_band, bands, min_segments + min_segments // 8, max_distances
        )

    def signatures(self, texts: pa.Array) -> Signatures:
        """Hash each text's segment subsets and their one-deletion variants in each of its bands."""
        shingles, offsets = self.shingle_sets(texts)
        assignments = self.visits(np.diff(offsets))
        sizes = np.diff(offsets)[assignments.rows]
        elements = shingles[concat_ranges(offsets[assignments.rows], sizes)]
        segment_offsets = lengths_to_offsets(assignments.n_segments)
        # A segment is a hash range, so its elements are contiguous in a sorted set.
        high_bits = (elements >> np.uint64(34)).view(np.int64)
        slots = np.repeat(segment_offsets[:-1], sizes) + (
            high_bits * assignments.n_segments.repeat(sizes) >> 30
        )
        seeds = splitmix64(
            concat_ranges(assignments.bands << 40, assignments.n_segments)
        )
        hashes = splitmix64(elements)
        subsets = seeds + row_sums(
            hashes, lengths_to_offsets(np.bincount(slots, minlength=len(seeds)))
        )
        deletions = subsets[slots] - hashes
        return Signatures(
            assignments, subsets.view(np.int64), deletions.view(np.int64), slots
        )


def allocate_probes(
    assignments: BandAssignments, equal_costs: np.ndarray, near_costs: np.ndarray
) -> np.ndarray:
    """Return each segment's probe level (0 to 2), chosen greedily by cost per band assignment.

    Level 1 costs `equal_costs` candidates, and level 2 costs an additional `near_costs`.
    """
    costs = np.column_stack([equal_costs, np.maximum(equal_costs, near_costs)]).ravel()
    cost_order = np.lexsort((costs, lengths_to_row_indices(2 * assignments.n_segments)))
    selected = cost_order[
        concat_ranges(
            lengths_to_offsets(2 * assignments.n_segments)[:-1],
            assignments.allowances + 1,
        )
    ]
    return np.bincount(selected // 2, minlength=len(equal_costs))
