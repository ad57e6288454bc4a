"""Inverted index for a Jaccard join: select candidate sets and the posting lists each must probe."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
)
from rxshelf.llm.segments import PartitionScheme, allocate_probes
from rxshelf.llm.texts import chunk_batches, map_partitions
from rxshelf.operators.ordered import get_shuffle_partitions

_TEXT_BYTES_PER_CHUNK = 2**23
_SUBSETS_PER_BUCKET = 2**20


def count_shared_subsets(
    texts: DataFrame, n_subsets: int, scheme: PartitionScheme
) -> DataFrame:
    """Count the segment subsets that each `doc_id` shares with another text.

    `at_home` is the count in the text's own size band, and `as_guest` the count in the band below.

    Subsets are shuffled as per-bucket arrays and identified by 32 further bits of their hash; a
    collision can only overcount. Duplicates within a chunk are already known to be shared, so all
    but one are salted. This avoids bucket skew even if a third of the corpus has the same subset.
    """
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(n_subsets / _SUBSETS_PER_BUCKET)
    )

    def extract_subsets(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        assignments, subsets, *_ = scheme.signatures(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[assignments.rows]
        return (
            subsets,
            doc_ids.repeat(assignments.n_segments),
            assignments.is_guest.repeat(assignments.n_segments),
        )

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _TEXT_BYTES_PER_CHUNK):
            parts = [extract_subsets(batch) for batch in chunk]
            subsets, doc_ids, is_secondary = map(np.concatenate, zip(*parts))
            is_shared, is_duplicate = _duplicate_masks(subsets)
            subsets[is_duplicate] = splitmix64(
                subsets[is_duplicate] + doc_ids[is_duplicate]
            )
            buckets = (subsets >> 32) % n_buckets
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            columns = subsets.astype(np.int32), doc_ids, is_secondary, is_shared
            lists = [
                to_list_array(column[order], lengths_to_offsets(sizes))
                for column in columns
            ]
            yield pa.record_batch(
                [bucket_ids, *lists], ["bucket", "tails", "owners", "guests", "shared"]
            )

    def count_shared(bucket: pa.Table) -> pa.Table:
        fingerprints, doc_ids, is_secondary, is_shared = (
            np.asarray(column.combine_chunks().flatten())
            for column in bucket.columns[1:]
        )
        is_shared = is_shared | _duplicate_masks(fingerprints)[0]
        unique_ids, inverse = np.unique(doc_ids[is_shared], return_inverse=True)
        counts = np.bincount(
            2 * inverse + is_secondary[is_shared], minlength=2 * len(unique_ids)
        )
        return pa.table(
            {"doc_id": unique_ids, "at_home": counts[::2], "as_guest": counts[1::2]}
        )

    packed = map_partitions(
        texts.select("doc_id", "text"),
        pack_buckets,
        "bucket bigint, tails array<int>, owners array<bigint>,"
        " guests array<boolean>, shared array<boolean>",
    )
    counts = packed.groupBy("bucket").applyInArrow(
        count_shared, "doc_id bigint, at_home bigint, as_guest bigint"
    )
    return counts.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def plan_probes(texts: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Index (`chunk`, `doc_id`, `rank`, `text`) rows and select the cheapest probes for each.

    Returns `doc_id`, `n_shingles`, the keys of the posting lists to probe (`probes`) and of those
    containing the text (`listed`), and two likely matches. A list's leader is its text with the
    lowest `rank`: `best_leader` is the lowest-ranked leader of any probed list, and `usual_leader`
    is the most frequent leader of the lists containing the text. A text whose probes all hit empty
    lists has no candidate match and is omitted.

    Counts are pre-aggregated by chunk, so a signature has at most one row per chunk.
    """

    def count_postings(chunk: pa.Table) -> pa.Table:
        stats = _ChunkIndex(chunk, scheme).lists
        return pa.table(
            {"chunk": pa.repeat(chunk["chunk"][0], len(stats["signature"])), **stats}
        )

    def select_probes(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        index = _ChunkIndex(chunk, scheme)
        index.adopt(totals)
        return index.probes()

    chunk_stats = texts.groupBy("chunk").applyInArrow(
        count_postings,
        "chunk bigint, signature bigint, n_subsets bigint, n_deletions bigint,"
        " leader_rank bigint, leader bigint",
    )
    signature_window = Window.partitionBy("signature")
    totals = chunk_stats.select(
        "chunk",
        "signature",
        F.sum("n_subsets").over(signature_window).alias("n_subsets"),
        F.sum("n_deletions").over(signature_window).alias("n_deletions"),
        F.min(F.struct("leader_rank", "leader")).over(signature_window).alias("lead"),
        F.count("*").over(signature_window).alias("n_chunks"),
    )
    updates = totals.where((F.col("n_chunks") > 1) & (F.col("n_subsets") > 0))
    updates = updates.select("chunk", "signature", "n_subsets", "n_deletions", "lead.*")
    return (
        texts.toDF(*texts.columns)
        .groupBy("chunk")
        .cogroup(updates.groupBy("chunk"))
        .applyInArrow(
            select_probes,
            "doc_id bigint, n_shingles bigint, probes array<bigint>, listed array<bigint>,"
            " best_leader bigint, usual_leader bigint",
        )
    )


class _ChunkIndex:
    """An inverted index over the signatures of one chunk.

    Each signature has two posting lists. One, keyed by the signature, holds the texts that have it
    as a subset. The other, keyed by its bitwise complement, holds those that have it as a deletion.
    """

    def __init__(self, chunk: pa.Table, scheme: PartitionScheme):
        chunk = chunk.sort_by([("rank", "ascending"), ("doc_id", "ascending")])
        self._doc_ids = chunk["doc_id"].to_numpy()
        signatures = scheme.signatures(chunk["text"].combine_chunks())
        self._visits = signatures.visits
        self._deleted_from = signatures.deleted_from
        keys, self._entries = np.unique(
            np.concatenate([signatures.subsets, signatures.deletions]),
            return_inverse=True,
        )
        self._subsets, self._deletions = np.split(
            self._entries, [len(signatures.subsets)]
        )
        subset_rows = signatures.visits.rows.repeat(signatures.visits.n_segments)
        self._rows = np.concatenate([subset_rows, subset_rows[signatures.deleted_from]])
        leader_rows = np.full(len(keys), len(chunk))
        np.minimum.at(leader_rows, self._entries, self._rows)
        self.lists = {
            "signature": keys,
            "n_subsets": np.bincount(self._subsets, minlength=len(keys)),
            "n_deletions": np.bincount(self._deletions, minlength=len(keys)),
            "leader_rank": chunk["rank"].to_numpy()[leader_rows],
            "leader": self._doc_ids[leader_rows],
        }

    def adopt(self, totals: pa.Table) -> None:
        """Overwrite local statistics with global totals for posting lists that span chunks."""
        indices = np.searchsorted(
            self.lists["signature"], totals["signature"].to_numpy()
        )
        for name, column in self.lists.items():
            column[indices] = totals[name].to_numpy()

    def probes(self) -> pa.Table:
        """Return each text's cheapest probes, the lists containing it, and their leaders."""
        n_subsets = self.lists["n_subsets"]
        n_deletions = self.lists["n_deletions"]
        n_equal = n_subsets[self._subsets] - 1
        n_larger = n_deletions[self._subsets]
        n_smaller = n_subsets[self._deletions]
        n_near = n_larger + np.bincount(self._deleted_from, n_smaller, len(n_equal))
        probe_levels = allocate_probes(self._visits, n_equal, n_near)

        equal_mask = (probe_levels > 0) & (n_equal > 0)
        smaller_mask = (probe_levels[self._deleted_from] > 1) & (n_smaller > 0)
        subset_probes = np.flatnonzero(np.concatenate([equal_mask, smaller_mask]))
        deletion_probes = np.flatnonzero((probe_levels > 1) & (n_larger > 0))
        probe_entries = np.concatenate([subset_probes, deletion_probes])
        postings = np.flatnonzero(np.concatenate([n_equal + n_larger, n_smaller]))
        keys = self.lists["signature"][self._entries]
        probe_keys = np.concatenate([keys[subset_probes], ~keys[deletion_probes]])
        posting_keys = np.where(
            postings < len(n_equal), keys[postings], ~keys[postings]
        )

        is_primary = ~self._visits.is_guest.repeat(self._visits.n_segments)[
            self._deleted_from
        ]
        n_texts = len(self._doc_ids)
        columns = {
            "doc_id": self._doc_ids,
            "n_shingles": np.bincount(
                self._rows[len(n_equal) :][is_primary], minlength=n_texts
            ),
            "probes": self._per_text(probe_entries, probe_keys),
            "listed": self._per_text(postings, posting_keys),
            "best_leader": self._best_leaders(probe_entries),
            "usual_leader": self._usual_leaders(postings),
        }
        return pa.table(columns).take(np.unique(self._rows[probe_entries]))

    def _per_text(self, entries: np.ndarray, keys: np.ndarray) -> pa.Array:
        rows = self._rows[entries]
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(self._doc_ids)))
        return to_list_array(keys[np.argsort(rows, kind="stable")], offsets)

    def _best_leaders(self, entries: np.ndarray) -> np.ndarray:
        list_ids = self._entries[entries]
        leaders = self.lists["leader"][list_ids]
        ranks = self.lists["leader_rank"][list_ids]
        return self._lowest(self._rows[entries], leaders, ranks)

    def _usual_leaders(self, entries: np.ndarray) -> np.ndarray:
        pairs = {
            "row": self._rows[entries],
            "leader": self.lists["leader"][self._entries[entries]],
        }
        votes = (
            pa.table(pairs)
            .group_by(list(pairs), use_threads=False)
            .aggregate([([], "count_all")])
        )
        rows, leaders, counts = (
            votes[name].to_numpy() for name in [*pairs, "count_all"]
        )
        return self._lowest(rows, leaders, -counts)

    def _lowest(
        self, rows: np.ndarray, leaders: np.ndarray, sort_key: np.ndarray
    ) -> np.ndarray:
        order = np.lexsort((leaders, sort_key, rows))
        min_indices = order[run_start_mask(rows[order])]
        selected = self._doc_ids.copy()
        selected[rows[min_indices]] = leaders[min_indices]
        return selected


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over duplicated values: all occurrences, and all but one per value."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = True
    is_shared = is_duplicate.copy()
    is_shared[order[duplicate_positions - 1]] = True
    return is_shared, is_duplicate
