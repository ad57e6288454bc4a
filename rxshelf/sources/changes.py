"""Row-level inserts, upserts and deletes, each an anti-join written to a new directory.

The input DataFrames are read more than once, so callers should materialize them first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.operators.joins import (
    broadcast_if_fits,
    lookup_join,
    measure_bytes,
    filter_new_rows,
)
from rxshelf.operators.selection import union_all
from rxshelf.scratch import materialize
from rxshelf.sources.store import Transaction


def replace_keys(tx: Transaction, name: str, keys: DataFrame, df: DataFrame) -> None:
    """Replace all table rows that match `keys` with the rows of `df`."""
    tx.ensure(name, df.schema)
    tx.replace(name, union_all([exclude_keys(tx.read(name), keys), df]))


def upsert(tx: Transaction, name: str, df: DataFrame, key: str) -> bool:
    """Upsert `df` into the table by `key`. Return whether any rows were upserted."""
    keys = df.select(key)
    if size_bytes := measure_bytes(keys):
        replace_keys(tx, name, broadcast_if_fits(keys, size_bytes), df)
    return size_bytes > 0


def delete(tx: Transaction, name: str, keys: DataFrame) -> None:
    """Delete the rows that match `keys`, using all of its columns as the join key."""
    tx.replace(name, exclude_keys(tx.read(name), keys))


def append_new(tx: Transaction, name: str, df: DataFrame, key: str) -> DataFrame:
    """Append and return the rows whose key is not yet in the table, so reruns are idempotent."""
    if name in tx and tx.paths(name):
        df = filter_new_rows(materialize(df), tx.read(name), key)
    return tx.append(name, df)


def upsert_newer(
    tx: Transaction, name: str, df: DataFrame, key: str, version_cols: Sequence[str]
) -> bool:
    """Upsert the rows that are new, or newer than the stored row according to `version_cols`.

    The version is stored with each row, so stale updates that arrive in a later run are also
    ignored. Return whether any rows were upserted.
    """
    tx.ensure(name, df.schema)
    stored_df = (
        tx.read(name)
        .dropna(subset=version_cols)
        .select(key, F.struct(*version_cols).alias("_held"))
    )
    is_newer = F.isnull("_held") | (F.struct(*version_cols) > F.col("_held"))
    newer_df = df.join(stored_df, key, "left").where(is_newer).drop("_held")
    return upsert(tx, name, materialize(newer_df), key)


def write_sorted(tx: Transaction, name: str, df: DataFrame) -> None:
    """Overwrite the table, sorted by its first column for data skipping in `filter_by_keys`."""
    sort_key = df.columns[0]
    tx.replace(name, df.repartitionByRange(sort_key).sortWithinPartitions(sort_key))


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no match in `keys`."""
    return lookup_join(df, keys, keys.columns, "left_anti")
