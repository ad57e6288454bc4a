"""Detect benchmark n-grams in training documents to prevent test set leakage."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.llm.arrays import (
    to_list_array,
    to_struct_array,
    bounded_slices,
    distinct,
    concat_ranges,
    lengths_to_row_indices,
)
from rxshelf.llm.texts import (
    PUNCTUATION_FOLDING,
    Words,
    per_text,
    split_words,
    text_digest,
    to_valid_text,
)
from rxshelf.llm.wu_manber import Matcher
from rxshelf.operators.joins import (
    materialize_and_broadcast_if_small,
    lookup_join,
    measure_bytes,
)
from rxshelf.operators.selection import union_all
from rxshelf.scratch import materialize

NGRAM_SIZE = 13
MIN_OVERLAP_RATIO = 0.05

# Bytes of benchmark text per shard. A shard's lookup tables are about nine times this size.
SHARD_BYTES = 2**23

_SPANS = "array<struct<start: bigint, end: bigint>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    min_overlap: float = MIN_OVERLAP_RATIO,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find n-gram overlap between documents (`doc_id`, `text`) and a benchmark (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each n-gram of
    `window` words in an item is a pattern; a shorter item is a single pattern. Returns `doc_id`,
    `n_words`, `spans` (word ranges covered by any match, zero-based, end exclusive), `item_ids`
    (sorted), `n_hit` (number of words in the spans) and `contaminated` (at least one word matches
    and the matched fraction is at least `min_overlap`).

    The lookup tables are sent to every task, so the benchmark is measured and split into shards of
    about `shard_bytes`, with one document scan per shard. Document texts are never shuffled.

    Returns one row per input row, even for null or duplicate IDs. Null and empty texts on either
    side have no words and never match, and an empty benchmark matches nothing. Duplicate items are
    listed once; items with a null ID still match but are not listed. Texts are never truncated, and
    other columns are ignored.
    """
    matches = _match_all_shards(
        documents, _shard_benchmark(benchmark, shard_bytes), window
    ).drop("digest")
    n_hit = _count_span_words(F.col("spans"))
    contaminated = _is_contaminated(n_hit, F.col("n_words"), min_overlap)
    return matches.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    min_overlap: float = MIN_OVERLAP_RATIO,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns.

    Each row is evaluated on its own text, even if its ID is null or duplicated. With one benchmark
    shard this is a filter on the scan; with more, it is an anti join on contaminated text digests.
    """
    shards = _shard_benchmark(benchmark, shard_bytes)
    if len(shards) == 1:
        hits = _match_shard(shards[0], window)
        return documents.where(
            ~_is_contaminated(_count_span_words(hits.spans), hits.n_words, min_overlap)
        )
    matches = _match_all_shards(documents, shards, window)
    flagged = matches.where(
        _is_contaminated(_count_span_words(matches.spans), matches.n_words, min_overlap)
    )
    digests = materialize_and_broadcast_if_small(flagged.select("digest").distinct())
    keyed_documents = documents.select(text_digest(), F.struct("*").alias("row"))
    return lookup_join(keyed_documents, digests, "digest", "left_anti").select("row.*")


class _NgramMatcher:
    """Matcher for one shard's n-grams. Duplicates share one pattern, mapped to all their items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_FOLDING)
        ngram_sizes = np.minimum(words.counts, window)
        n_ngrams = np.where(ngram_sizes > 0, words.counts - ngram_sizes + 1, 0)
        rows = lengths_to_row_indices(n_ngrams)
        starts = concat_ranges(words.offsets[:-1], n_ngrams)
        pattern_ids = _assign_ngram_ids(words, starts, ngram_sizes[rows])
        first_indices = np.unique(pattern_ids, return_index=True)[1]
        self._matcher = Matcher(
            words, starts[first_indices], ngram_sizes[rows[first_indices]]
        )

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[rows]
        pairs = distinct((pattern_ids << 32 | item_indices)[item_indices >= 0])
        offsets = np.searchsorted(pairs >> 32, np.arange(len(first_indices) + 1))
        self._item_ids = encoded_ids.dictionary
        self._items = pairs.astype(np.int32)
        self._item_offsets = offsets.astype(np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, PUNCTUATION_FOLDING)
        # Pad each text with one trailing slot so that spans of adjacent texts don't merge.
        padded_offsets = words.offsets + np.arange(len(texts) + 1)
        coverage_deltas = np.zeros(padded_offsets[-1], np.int32)
        matched_pairs = np.empty(0, np.int64)
        for starts, pattern_ids in self._matcher.find(words):
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            np.add.at(coverage_deltas, starts + rows, 1)
            np.add.at(
                coverage_deltas, starts + rows + self._matcher.lengths[pattern_ids], -1
            )
            matched_pairs = distinct(np.append(matched_pairs, rows << 32 | pattern_ids))
        return to_struct_array(
            n_words=words.counts,
            spans=_find_covered_spans(coverage_deltas, padded_offsets),
            item_ids=self._items_behind(
                matched_pairs >> 32, matched_pairs & 0xFFFFFFFF, len(texts)
            ),
        )

    def _items_behind(
        self, rows: np.ndarray, pattern_ids: np.ndarray, n_rows: int
    ) -> pa.Array:
        starts = self._item_offsets[pattern_ids]
        pairs = np.empty(0, np.int64)
        counts = self._item_offsets[pattern_ids + 1] - starts
        for batch in bounded_slices(counts, 2**20):
            items = self._items[concat_ranges(starts[batch], counts[batch])]
            pairs = distinct(
                np.append(pairs, np.repeat(rows[batch], counts[batch]) << 32 | items)
            )
        offsets = np.searchsorted(pairs >> 32, np.arange(n_rows + 1))
        return to_list_array(self._item_ids.take(pairs & 0xFFFFFFFF), offsets)


def _assign_ngram_ids(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign each n-gram a zero-based ID. N-grams share an ID if and only if they are identical."""
    word_ids = words.spellings().dictionary_encode().indices.to_numpy()
    ngram_ids = lengths.astype(np.int64)
    for position in range(lengths.max(initial=0)):
        prefix_keys = (
            ngram_ids << 32 | word_ids[starts + np.minimum(position, lengths - 1)]
        )
        ngram_ids = (
            pa.array(prefix_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return ngram_ids


def _find_covered_spans(
    coverage_deltas: np.ndarray, padded_offsets: np.ndarray
) -> pa.Array:
    edges = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    offsets = np.searchsorted(edges[::2], padded_offsets)
    row_starts = np.repeat(padded_offsets[:-1], np.diff(offsets))
    return to_list_array(
        to_struct_array(start=edges[::2] - row_starts, end=edges[1::2] - row_starts),
        offsets,
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", to_valid_text()).distinct()
    n_shards = max(math.ceil(measure_bytes(items) / shard_bytes), 1)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    return [items.where(shard_id == index) for index in range(n_shards)]


def _match_shard(items: DataFrame, window: int) -> Column:
    """Match each text against one shard, returning a (`n_words`, `spans`, `item_ids`) struct."""
    if window < 1:
        raise ValueError("a window has at least one word")
    id_type = dict(items.dtypes)["item_id"]
    result_schema = f"n_words bigint, spans {_SPANS}, item_ids array<{id_type}>"
    return per_text(_NgramMatcher(items.toArrow(), window), result_schema, "text")


def _match_all_shards(
    documents: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Merge each row's matches across shards. Shards after the first materialize only matches."""

    def search(items: DataFrame) -> DataFrame:
        with_hits = documents.select(
            "doc_id", text_digest(), _match_shard(items, window).alias("hits")
        )
        return with_hits.select("doc_id", "digest", "hits.*")

    matches = search(shards[0])
    spans = F.col("spans")
    item_ids = F.col("item_ids")
    if len(shards) > 1:
        shard_hits = [
            materialize(search(items).where(F.size("spans") > 0))
            for items in shards[1:]
        ]
        extra_hits = F.collect_set(F.struct("spans", "item_ids")).alias("more")
        matches = lookup_join(
            matches,
            union_all(shard_hits).groupBy("digest").agg(extra_hits),
            "digest",
            "left",
        )
        all_spans = F.concat(spans, F.flatten("more.spans"))
        spans = F.coalesce(_merge_spans(all_spans), spans)
        item_ids = F.coalesce(
            F.array_union(item_ids, F.flatten("more.item_ids")), item_ids
        )
    return matches.withColumns(
        {"spans": spans, "item_ids": F.sort_array(item_ids)}
    ).drop("more")


def _count_span_words(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _is_contaminated(n_hit: Column, n_words: Column, min_overlap: float) -> Column:
    threshold = Fraction(min_overlap).limit_denominator()
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= n_words * threshold.numerator
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.start <= last.end, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS), merge_span)
