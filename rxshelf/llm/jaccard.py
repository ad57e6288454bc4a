"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts, using the smallest id as the representative.
2. Count each text's segment subsets across the corpus. Most texts have more unique subsets than
   a similar pair can differ in, so they cannot match and are pruned.
3. Index the remaining texts with their one-deletion variants and select their cheapest probes.
4. Verify candidates on their unhashed shingles, comparing each text with one block at a time.

When grouping documents, each text is first compared with the leaders of its posting lists, and
then, if unmatched, with a sample of a leader's followers. Texts with the same leader are already
connected, which avoids comparing near duplicates pairwise. All other candidates are still verified.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import sum_if
from rxshelf.llm.arrays import to_struct_array, lengths_to_offsets, row_sums
from rxshelf.llm.segment_index import count_shared_subsets, plan_probes
from rxshelf.llm.segments import PartitionScheme
from rxshelf.llm.texts import per_text, text_digest, to_valid_text
from rxshelf.operators.components import connected_components
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.operators.ordered import get_shuffle_partitions
from rxshelf.scratch import materialize

# Sizes in shingles: an indexing chunk, a comparison block, and the maximum volume of requests for
# one block that a single task handles.
_CHUNK = 2**17
_BLOCK = 2**15
_REQUESTS = 2**17

# Size in shingles of the follower sample used as a fallback when a text does not match the leader.
_DEPUTIES = 2**13

# Hash partitioning only balances the load if each task receives several splits.
_SPLITS_PER_TASK = 4

# Minimum ratio of request volume to block size per replica, which bounds replication overhead.
_LEAST_USE = 2


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts, and the mapping from documents to their representatives."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs of distinct texts among (`doc_id`, `text`) rows.

    `pairs` has `doc_id` < `partner`, both representatives, with their `intersection` and `union`
    sizes. `members` has `doc_id`, `n_shingles` and `representative`. A large near-duplicate group
    produces many pairs; `find_similar_groups` uses the same matching rules without listing them.
    """
    join = _SimilarityJoin(documents, PartitionScheme(shingle_words, threshold))
    unassigned = join.plans.select("doc_id", F.lit(None).cast("long").alias("leader"))
    matches = join.probe(unassigned)
    ordered_ids = F.least("doc_id", "partner"), F.greatest("doc_id", "partner")
    pairs = (
        matches.select(*ordered_ids, "intersection", "union")
        .toDF(*matches.columns)
        .distinct()
    )
    return SimilarPairs(
        pairs, join.members.select("doc_id", "n_shingles", "representative")
    )


def find_similar_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Shingles are the distinct n-grams of `shingle_words` words, after splitting on ASCII whitespace
    and lowercasing A-Z; a shorter text is a single shingle. Two texts match if their Jaccard
    similarity is at least `threshold`. There are no false negatives, and texts are never truncated.

    Null texts and texts without words have no shingles and never match. Rows with a null id are
    dropped. Rows that share an id are one document; if their texts differ, the one with the most
    shingles is used, with ties broken by the greatest digest. Other columns are ignored.
    """
    groups = _SimilarityJoin(
        documents, PartitionScheme(shingle_words, threshold)
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each group defined by `find_similar_groups`.

    For a duplicated id, keep one row with the text used for matching. Keep all rows with a null id.
    """
    groups = materialize(
        _SimilarityJoin(documents, PartitionScheme(shingle_words, threshold)).groups()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    excluded_ids = materialize_and_broadcast_if_small(
        groups.where(~is_canonical | has_duplicate_id).select("doc_id")
    )
    duplicate_keys = materialize_and_broadcast_if_small(
        groups.where(is_canonical & has_duplicate_id).select("doc_id", "digest")
    )
    packed_rows = documents.select("doc_id", text_digest(), F.struct("*").alias("row"))
    duplicates_by_id = lookup_join(
        packed_rows, duplicate_keys, ["doc_id", "digest"], "left_semi"
    ).groupBy("doc_id")
    deduplicated = duplicates_by_id.agg(
        F.min_by("row", F.to_json("row")).alias("row")
    ).select("row.*")
    return lookup_join(documents, excluded_ids, "doc_id", "left_anti").union(
        deduplicated
    )


class _SimilarityJoin:
    """Stages of a similarity join. The constructor deduplicates, prunes and plans the probes."""

    def __init__(self, documents: DataFrame, scheme: PartitionScheme):
        self._scheme = scheme
        rows = documents.select(
            F.col("doc_id").cast("long"), to_valid_text(), text_digest()
        )
        rows = rows.where(F.col("doc_id").isNotNull())
        text_stats = materialize(
            rows.select("doc_id", "digest", self._measures().alias("measures"))
        )
        # Intermediate results are smaller than the input, so they need no more files than it has.
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self._files = max(text_stats.rdd.getNumPartitions(), parallelism)
        self.members = self._saved(_with_representatives(text_stats))
        representatives = self.members.where(F.col("doc_id") == F.col("representative"))
        join_keys = ["doc_id", "digest"]
        duplicates = text_stats.select(join_keys).join(
            representatives, join_keys, "left_anti"
        )
        duplicates = materialize_and_broadcast_if_small(
            duplicates.coalesce(self._files)
        )
        candidates = self._contested(
            lookup_join(rows, duplicates, join_keys, "left_anti"), representatives
        )
        self._texts = self._saved(
            lookup_join(rows, candidates, join_keys).drop("digest").distinct()
        )
        self.plans = self._saved(plan_probes(self._texts, scheme))

    def groups(self) -> DataFrame:
        """Return the members with their `component_id`."""
        assignments = self._saved(
            self._follow_deputies(self._saved(self._follow_leaders()))
        )
        edges = assignments.dropna().union(
            self.probe(assignments).select("doc_id", "partner")
        )
        components = connected_components(edges).toDF("representative", "component")
        labelled = lookup_join(self.members, components, "representative", "left")
        component_id = F.coalesce("component", "representative").alias("component_id")
        return labelled.select("doc_id", "digest", "n_rows", "n_shingles", component_id)

    def probe(self, assignments: DataFrame) -> DataFrame:
        """Find matches between texts not sharing a `leader`; a match's leader is its `partner`.

        Texts are clustered (`team`) by leader, or by `usual_leader` if unassigned. Matching is
        symmetric, so only the lower-ranked cluster of a pair sends requests. The largest cluster
        with a leader ranks highest and sends none.
        """
        leader = F.col("leader")
        cluster_columns = {
            "linked": leader.isNotNull(),
            "centre": F.coalesce(leader, "usual_leader"),
        }
        texts = _split_groups_by_weight(
            self.plans.join(assignments, "doc_id").withColumns(cluster_columns),
            [*cluster_columns],
            _BLOCK,
        )
        texts = self._saved(
            texts.select(
                "doc_id",
                "n_shingles",
                "probes",
                "listed",
                F.coalesce(leader, "doc_id").alias("stands_for"),
                F.struct("linked", "weight", "centre").alias("team"),
                "part",
            )
        )
        index = texts.select(
            F.explode("listed").alias("key"), "team", "part"
        ).distinct()
        clusters = index.select("key", "team").distinct()
        probes = texts.select(
            "doc_id",
            "n_shingles",
            F.col("team").alias("own"),
            F.explode("probes").alias("key"),
        )
        probe_cluster = F.col("own")
        should_compare = (F.col("team") > probe_cluster) | (
            (F.col("team") == probe_cluster) & ~probe_cluster.linked
        )
        candidates = lookup_join(
            lookup_join(probes, clusters, "key").where(should_compare),
            index,
            ["key", "team"],
        )
        block_id = F.xxhash64("team", "part").alias("block")
        requests = self._saved(
            candidates.select(block_id, "doc_id", "n_shingles").distinct()
        )
        return self._verify(
            requests, texts.select(block_id, "doc_id", "n_shingles", "stands_for")
        )

    def _saved(self, rows: DataFrame) -> DataFrame:
        return materialize(rows.coalesce(self._files))

    def _measures(self) -> Column:
        scheme = self._scheme

        def compute_text_stats(texts: pa.Array) -> pa.Array:
            shingles, offsets = scheme.shingle_sets(texts)
            visits = scheme.visits(np.diff(offsets))
            pruning_limits = np.zeros((2, len(texts)), np.int64)
            pruning_limits[1 * visits.is_guest, visits.rows] = (
                visits.n_segments - visits.allowances - 1
            )
            return to_struct_array(
                n_shingles=np.diff(offsets),
                n_subsets=np.bincount(
                    visits.rows, visits.n_segments, len(texts)
                ).astype(np.int64),
                spare_at_home=pruning_limits[0],
                spare_as_guest=pruning_limits[1],
                least_shingle=np.append(shingles.view(np.int64), 0)[offsets[:-1]],
            )

        field_names = (
            "n_shingles",
            "n_subsets",
            "spare_at_home",
            "spare_as_guest",
            "least_shingle",
        )
        return per_text(
            compute_text_stats,
            ", ".join(f"{name} bigint" for name in field_names),
            "text",
        )

    def _contested(self, texts: DataFrame, representatives: DataFrame) -> DataFrame:
        """Return the texts that share enough subsets to be candidates, with a `chunk` and `rank`.

        Texts with fewer unique subsets are more central to their group and get a lower rank.
        Near duplicates usually have the same minimum shingle, so it is used to assign chunks.
        Groups are split into parts of a quarter of a chunk to prevent skew from large groups.
        """
        n_subsets = representatives.agg(F.sum("n_subsets")).first()[0] or 0
        shared_counts = representatives.join(
            count_shared_subsets(texts, n_subsets, self._scheme), "doc_id"
        )
        home_count = F.col("at_home")
        guest_count = F.col("as_guest")
        is_candidate = (home_count > F.col("spare_at_home")) | (
            guest_count > F.col("spare_as_guest")
        )
        rank = F.round(
            1e6 * (1 - (home_count + guest_count) / F.col("n_subsets"))
        ).cast("long")
        candidates = self._saved(
            shared_counts.where(is_candidate).withColumn("rank", rank)
        )
        n_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 0
        n_chunks = max(get_shuffle_partitions(texts), math.ceil(n_shingles / _CHUNK))
        chunk_id = F.pmod(F.xxhash64("least_shingle", "part"), F.lit(n_chunks)).alias(
            "chunk"
        )
        split_size = n_shingles // (n_chunks * _SPLITS_PER_TASK) + 1
        chunked = _split_groups_by_weight(candidates, ["least_shingle"], split_size)
        chunked = chunked.select("doc_id", "digest", "rank", chunk_id)
        return materialize_and_broadcast_if_small(chunked.coalesce(self._files))

    def _follow_leaders(self) -> DataFrame:
        """Set each text's `leader` to the first of its two candidates that it matches, or null."""
        candidate_leaders = F.array_distinct(F.array("best_leader", "usual_leader"))
        requests = self.plans.select(
            F.explode(candidate_leaders).alias("block"), "doc_id", "n_shingles"
        )
        requests = requests.where(F.col("block") != F.col("doc_id"))
        # Texts in a posting list have similar sizes, so estimate a leader's size from its requests.
        leaders = requests.groupBy("block").agg(F.max("n_shingles").alias("n_shingles"))
        blocks = leaders.withColumns(
            dict.fromkeys(["doc_id", "stands_for"], F.col("block"))
        )
        edges_by_id = self._verify(requests, blocks).groupBy("doc_id")
        matches = self.plans.join(
            edges_by_id.agg(F.collect_set("partner").alias("by")), "doc_id", "left"
        )
        matched_leaders = F.filter(
            candidate_leaders,
            lambda leader: (leader == F.col("doc_id")) | F.array_contains("by", leader),
        )
        return matches.select("doc_id", F.get(matched_leaders, 0).alias("leader"))

    def _follow_deputies(self, assignments: DataFrame) -> DataFrame:
        """Assign unmatched texts to a large cluster's leader if they match a sampled follower.

        A leader has its own edits, so part of any large group falls just below the threshold. One
        match connects such a text, whereas `probe` would compare it with every block of the group.
        """
        texts = self.plans.join(assignments, "doc_id")
        leader = F.col("leader")
        unassigned = texts.where(leader.isNull()).withColumn(
            "block", F.col("usual_leader")
        )
        clusters = _split_groups_by_weight(
            texts.where(leader.isNotNull()), ["leader"], _DEPUTIES
        )
        samples = clusters.where((F.col("part") == 0) & (F.col("weight") > _BLOCK))
        samples = samples.withColumns(dict.fromkeys(["block", "stands_for"], leader))
        columns = "block", "doc_id", "n_shingles"
        matches = self._verify(
            unassigned.select(*columns), samples.select(*columns, "stands_for")
        )
        joined = assignments.join(matches, "doc_id", "left")
        return joined.select("doc_id", F.coalesce(leader, "partner").alias("leader"))

    def _verify(self, requests: DataFrame, blocks: DataFrame) -> DataFrame:
        """Compare each request with the texts in its block and return the matches."""
        scheme = self._scheme
        salted = lookup_join(
            _salt_and_replicate_blocks(requests, blocks),
            self._texts.select("doc_id", "text"),
            "doc_id",
        )
        return salted.groupBy("block", "copy").applyInArrow(
            lambda rows: _find_block_edges(rows, scheme),
            "doc_id bigint, partner bigint, intersection bigint, union bigint",
        )


def _salt_and_replicate_blocks(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each requested block and route each request to one replica using a salt (`copy`).

    The replica count scales with a block's share of all requests, so a hot block is spread across
    tasks at any level of parallelism. Requests for empty blocks are dropped.
    """
    total_shingles = requests.agg(F.sum("n_shingles")).first()[0] or 0
    split_size = total_shingles / (get_shuffle_partitions(requests) * _SPLITS_PER_TASK)
    combined = blocks.unionByName(requests, allowMissingColumns=True)
    is_request = F.isnull("stands_for")
    request_size = sum_if(is_request, "n_shingles")
    block_size = sum_if(~is_request, "n_shingles")
    replica_capacity = F.least(
        F.greatest(block_size * _LEAST_USE, F.lit(split_size)), F.lit(_REQUESTS)
    )
    n_replicas = F.when(block_size > 0, F.ceil(request_size / replica_capacity)).alias(
        "n"
    )
    replica_counts = combined.groupBy("block").agg(n_replicas).where(F.col("n") > 0)
    request_salt = F.array(F.pmod(F.hash("doc_id"), "n"))
    all_salts = F.sequence(F.lit(0), F.col("n") - 1)
    salt = F.explode(F.when(is_request, request_salt).otherwise(all_salts)).alias(
        "copy"
    )
    return lookup_join(combined, replica_counts, "block").select(
        "block", salt, "doc_id", "stands_for"
    )


def _find_block_edges(rows: pa.Table, scheme: PartitionScheme) -> pa.Table:
    """Return one edge per request and matching text or leader (`stands_for`) in the block."""
    in_block = np.asarray(rows["stands_for"].is_valid())
    block = rows.filter(in_block)
    requests = rows.filter(~in_block)
    vocabulary = {}
    shingle_sets = [
        [
            vocabulary.setdefault(shingle, len(vocabulary))
            for shingle in scheme.spelled_shingles(text)
        ]
        for text in block["text"].to_pylist()
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingle_ids = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes)
    doc_ids = block["doc_id"].to_numpy()
    partners = block["stands_for"].to_numpy()
    edges = [np.empty((4, 0), np.int64)]
    for doc_id, text in zip(
        requests["doc_id"].to_pylist(), requests["text"].to_pylist()
    ):
        shingles = scheme.spelled_shingles(text)
        in_request = np.zeros(len(vocabulary) + 1, bool)
        in_request[[vocabulary.get(shingle, -1) for shingle in shingles]] = True
        intersection = row_sums(in_request[shingle_ids], offsets)
        union = sizes + len(shingles) - intersection
        is_similar = (
            intersection * scheme.threshold.denominator
            >= union * scheme.threshold.numerator
        )
        hits = np.flatnonzero(is_similar & (doc_ids != doc_id))
        hits = hits[np.unique(partners[hits], return_index=True)[1]]
        edges.append(
            [
                np.full(len(hits), doc_id),
                partners[hits],
                intersection[hits],
                union[hits],
            ]
        )
    return pa.table(
        list(np.hstack(edges)), ["doc_id", "partner", "intersection", "union"]
    )


def _with_representatives(text_stats: DataFrame) -> DataFrame:
    """Map each distinct id to the smallest id with the same text, or itself if it has no words."""
    selected_text = F.max(F.struct("measures.n_shingles", "digest", "measures")).alias(
        "text"
    )
    per_id = text_stats.groupBy("doc_id").agg(
        selected_text, F.count("*").alias("n_rows")
    )
    per_id = per_id.select("doc_id", "n_rows", "text.digest", "text.measures.*")
    min_ids = per_id.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    representative = F.when(F.col("n_shingles") > 0, F.col("representative")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(per_id, min_ids, "digest").withColumn(
        "representative", representative
    )


def _split_groups_by_weight(
    texts: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Add each group's shingle count (`weight`) and hash it into `part`s of about `size` each."""
    weights = texts.groupBy(*keys).agg(F.sum("n_shingles").alias("weight"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / size))
    return lookup_join(texts, weights, keys).withColumn("part", part)
