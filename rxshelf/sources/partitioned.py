"""Tables partitioned by date, month or ID bucket, so updates rewrite only affected partitions."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxshelf.operators.joins import filter_by_keys, lookup_join
from rxshelf.operators.selection import sum_by
from rxshelf.scratch import materialize
from rxshelf.sources.store import Snapshot, Transaction

# A partition is compacted into one directory once appends spread it over more than this many.
MAX_FOLDERS_PER_PART = 24


def id_partition_expr(column: str) -> str:
    """Return SQL that assigns blocks of 16,384 IDs round-robin to at most 1,024 partitions."""
    return f"pmod(shiftright({column}, 14), 1024)"


@dataclass(frozen=True)
class PartitionedTable:
    """A table defined by its name, DDL schema and a low-cardinality SQL partition expression.

    `keys` arguments hold a subset of the table's columns, including those that `part` references.
    They are read several times, so callers should materialize them first.
    """

    name: str
    columns: str
    part: str

    def create(self, tx: Transaction, rows: DataFrame | None = None) -> None:
        """Create or replace the table, optionally populating it with `rows`."""
        tx.create(self.name, StructType.fromDDL(self.columns))
        if rows is not None:
            self._write(tx, rows)

    def read(self, store: Snapshot, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those that match `keys`, using partition pruning."""
        if keys is None or not store.paths(self.name):
            return store.read(self.name)
        return filter_by_keys(store.read(self.name, self._parts_of(keys)), keys)

    def append(self, tx: Transaction, rows: DataFrame) -> None:
        """Append rows without checking existing data, then compact any fragmented partitions."""
        self._write(tx, rows)
        dir_counts = Counter(tx.parts(self.name))
        if fragmented := [
            p for p in dir_counts if dir_counts[p] > MAX_FOLDERS_PER_PART
        ]:
            self._write(tx, tx.read(self.name, fragmented), fragmented)

    def put(self, tx: Transaction, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all table rows that match `keys` with `rows`."""
        if partitions := self._parts_of(keys):
            unmatched_df = lookup_join(
                tx.read(self.name, partitions), keys, keys.columns, "left_anti"
            )
            self._write(
                tx, unmatched_df.union(rows.select(unmatched_df.columns)), partitions
            )

    def add(
        self, tx: Transaction, deltas_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Add deltas to each key's totals, drop all-zero rows and return the materialized deltas."""
        deltas_df = materialize(deltas_df)
        if partitions := self._parts_of(deltas_df):
            self._write(
                tx,
                merge_totals(tx.read(self.name, partitions), deltas_df, key),
                partitions,
            )
        return deltas_df

    def _parts_of(self, keys: DataFrame) -> list[str]:
        partitions_df = keys.select(F.expr(self.part).cast("string")).distinct()
        return [partition for (partition,) in partitions_df.collect()]

    def _write(
        self, tx: Transaction, rows: DataFrame, overwrite_partitions: Sequence[str] = ()
    ) -> None:
        tx.write_parts(self.name, rows, F.expr(self.part), overwrite_partitions)


def merge_totals(
    totals: DataFrame, deltas_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum totals and deltas per key, dropping rows in which every measure is zero."""
    sums_df = sum_by(totals.unionByName(deltas_df), *key)
    return sums_df.where(
        " OR ".join(f"{name} != 0" for name in sums_df.drop(*key).columns)
    )
