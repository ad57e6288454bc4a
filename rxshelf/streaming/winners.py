"""Stateful streaming deduplication that keeps one message per key and emits a changelog.

A job runs as two streams. The first validates the feed against the catalog and reduces each batch
to one candidate per key, using skew-tolerant joins and aggregations. The second keeps each key's
selected row in Spark's state store and emits signed changes: weight 1 for a newly selected row, and
-1 to retract the row it replaces. A batch therefore accesses only the state for its own keys,
regardless of the size of the history.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rxshelf.operators.selection import first_per_key, sum_by, union_all
from rxshelf.sources.store import Store, Transaction
from rxshelf.streaming.runner import follow, for_each_batch

# Each group of 256 consecutive keys shares one state store value, and therefore one Python call.
_KEY_BITS_PER_GROUP = 8

_ENTRY_SCHEMA = "contest string, key long, rank long, tie long, row string"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class DeduplicationSpec:
    """A rule that keeps the row with the lowest `rank` per `key`, breaking ties by lowest `tie`.

    `key`, `rank` and `tie` are SQL expressions that evaluate to longs.
    """

    name: str
    columns: str
    key: str
    rank: str = "0"
    tie: str = "0"

    def entries(self, df: DataFrame) -> DataFrame:
        """Return a batch's best candidate per key, in the entry schema shared by all specs."""
        ranking_cols = [
            F.expr(getattr(self, name)).cast("long") for name in ("key", "rank", "tie")
        ]
        payload = F.struct(*StructType.fromDDL(self.columns).names)
        ranked = df.select(*ranking_cols, payload).toDF("key", "rank", "tie", "row")
        candidates = first_per_key(ranked, ["key"], ["rank", "tie"])
        return candidates.withColumns(
            {"row": F.to_json("row", _JSON_OPTIONS), "contest": F.lit(self.name)}
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        """Deserialize this spec's rows from a changelog batch, keeping their `weight`."""
        payload = F.from_json("row", self.columns, _JSON_OPTIONS | {"mode": "FAILFAST"})
        return batch.where(F.col("contest") == self.name).select(
            F.inline(F.array(payload)), "weight"
        )


@dataclass(frozen=True)
class StreamingQueryGroup:
    """A job's streaming queries, managed like a single StreamingQuery."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Block until any query terminates, then stop the rest. Raise if that query failed."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def start_deduplication_streams(
    feed: DataFrame,
    store: Store,
    build_candidates: Callable[[DataFrame], Sequence[DataFrame]],
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQueryGroup:
    """Start or resume the staging and deduplication streams.

    `build_candidates` converts messages to candidates, and `apply_batch` consumes the changelog.
    Replaying a staging batch after a failure is safe, as a duplicate never replaces a selected row.
    """
    staging_dir = f"{store.root}/entries"

    def stage_candidates(messages: DataFrame, _: int) -> None:
        union_all(build_candidates(messages)).write.mode("append").parquet(staging_dir)

    queries = [
        for_each_batch(
            feed, stage_candidates, f"{store.root}/_screening", trigger_interval
        )
    ]
    if trigger_interval is None:
        queries.pop().awaitTermination()
    candidates = store.spark.readStream.schema(_ENTRY_SCHEMA).parquet(
        f"{staging_dir}/*.parquet"
    )
    return StreamingQueryGroup(
        [
            *queries,
            follow(
                _deduplicate_to_changelog(candidates),
                store,
                apply_batch,
                trigger_interval,
            ),
        ]
    )


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Return the rows with a positive net weight, dropping the `weight` column."""
    net_changes = sum_by(changes, *changes.drop("weight").columns)
    return net_changes.where(F.col("weight") > 0).drop("weight")


def with_weight(df: DataFrame, weight: int) -> DataFrame:
    """Convert rows to signed changes by adding a constant `weight` column."""
    return df.withColumn("weight", F.lit(weight).cast("long"))


def _deduplicate_to_changelog(candidates: DataFrame) -> DataFrame:
    # A nested function is pickled by value, so executors do not need this package installed.
    def update_group_state(
        group_key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        existing = (
            {key: tuple(entry) for key, *entry in zip(*state.get)}
            if state.exists
            else {}
        )
        updates = {}
        for batch in batches:
            columns = [batch[name].tolist() for name in ("key", "rank", "tie", "row")]
            for key, *entry in zip(*columns):
                current_best = updates.get(key) or existing.get(key)
                if current_best is None or tuple(entry[:2]) < current_best[:2]:
                    updates[key] = tuple(entry)
        if updates:
            merged_entries = [
                (key, *entry) for key, entry in (existing | updates).items()
            ]
            state.update(tuple(map(list, zip(*merged_entries))))
            changes = [(group_key[0], entry[2], 1) for entry in updates.values()]
            changes += [
                (group_key[0], existing[key][2], -1)
                for key in updates
                if key in existing
            ]
            yield pd.DataFrame(changes, columns=["contest", "row", "weight"])

    grouped = candidates.withColumn("group", F.shiftright("key", _KEY_BITS_PER_GROUP))
    return grouped.groupBy("contest", "group").applyInPandasWithState(
        update_group_state,
        "contest string, row string, weight long",
        "keys array<long>, ranks array<long>, ties array<long>, rows array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
