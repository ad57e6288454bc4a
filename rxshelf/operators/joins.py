"""Skew-tolerant joins and size-based broadcast helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rxshelf.functions.amounts import zero_if_null
from rxshelf.scratch import materialize

# Session config: the maximum measured size, in bytes, of a DataFrame to broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.rxshelf.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Fixed size of one value in a hash table, excluding string or binary content.
CELL_BYTES = 16

# `filter_by_keys` pushes down at most this many id ranges, using buckets no narrower than a Parquet page.
_ID_RANGES = 32
_IDS_PER_PAGE = 20_000

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType)

_NULL_SAFE_EQUALS_SQL = "`{0}` <=> `{1}`"

# Null-safe equality with a single long as the join key, which Spark sorts and looks up much faster.
# Flipping a bit keeps the join's partitioning distinct from partitioning on the id itself.
_NULL_SAFE_ID_EQUALS_SQL = (
    "(coalesce(`{0}`, 0) ^ 1) = (coalesce(`{1}`, 0) ^ 1)"
    " AND if(`{0}` IS NULL, `{1}` IS NULL, `{1}` IS NOT NULL)"
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides were shuffled for
    that join alone. A plain equi-join shares its shuffle with an aggregation on the same key
    before or after it, leaving the hot key in one task. Null-safe equality is partitioned
    differently, so it never shares that shuffle. It also means null keys match each other.

    Consecutive lookups on the same key would still share a shuffle: join the lookup tables first.
    """
    keys = [keys] if isinstance(keys, str) else keys
    prefix = "_fact_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix = f"_{prefix}"
    key_aliases = {key: prefix + key for key in keys}
    is_single_long_key = len(keys) == 1 and dict(df.dtypes)[keys[0]] == "bigint"
    equals_sql = (
        _NULL_SAFE_ID_EQUALS_SQL if is_single_long_key else _NULL_SAFE_EQUALS_SQL
    )
    condition = F.expr(
        " AND ".join(equals_sql.format(*names) for names in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def measure_bytes(df: DataFrame) -> int:
    """Scan `df` to estimate its size in bytes as a join hash table."""
    return df.agg(_total_bytes(df)).first()[0]


def broadcast_if_fits(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limit; otherwise return it unchanged.

    The hint avoids the large table's shuffle, which Spark starts before it knows the other side's size.
    """
    return (
        F.broadcast(df)
        if measured_bytes <= get_broadcast_limit(df.sparkSession)
        else df
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that this library may broadcast in the session."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure `df`, and add a broadcast hint if it is within the limit.

    An empty result is returned with `limit(0)` so the optimizer can eliminate joins against it.
    """
    df = materialize(df)
    size_bytes = measure_bytes(df)
    return broadcast_if_fits(df, size_bytes) if size_bytes else df.limit(0)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to `keys_df`, whose first column must be an id or date.

    The keys are measured eagerly. Range predicates on their first column are pushed down to the
    table scan, so looking up recent ids and a few old ones reads little of a large, sorted log.
    Small key sets are broadcast to avoid shuffling the table.
    """
    leading_key, dtype = keys_df.dtypes[0]
    bounds = [agg_func(leading_key).cast("string") for agg_func in (F.min, F.max)]
    size_bytes, min_key, max_key = keys_df.agg(_total_bytes(keys_df), *bounds).first()
    key_ranges = [(min_key, max_key)]
    if (
        dtype == "bigint"
        and min_key
        and int(max_key) - int(min_key) > _ID_RANGES * _IDS_PER_PAGE
    ):
        bucket = F.floor(
            F.col(leading_key) / ((int(max_key) - int(min_key)) / (_ID_RANGES - 1))
        )
        key_ranges = [row[1:] for row in keys_df.groupBy(bucket).agg(*bounds).collect()]
    typed_ranges = [
        [F.lit(bound).cast(dtype) for bound in key_range] for key_range in key_ranges
    ]
    in_range = reduce(
        or_, (F.col(leading_key).between(lower, upper) for lower, upper in typed_ranges)
    )
    distinct_keys = broadcast_if_fits(keys_df.distinct(), size_bytes)
    return lookup_join(df.where(in_range), distinct_keys, keys_df.columns, "left_semi")


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose numeric key is not in `existing_df`."""
    return lookup_join(
        incoming_df,
        filter_by_keys(existing_df.select(key), incoming_df.select(key)),
        key,
        "left_anti",
    )


def _total_bytes(df: DataFrame) -> Column:
    leaves = [
        leaf
        for field in df.schema
        for leaf in _get_leaf_fields(field.name, field.dataType)
    ]
    lengths = [
        zero_if_null(F.octet_length(path))
        for path, dtype in leaves
        if isinstance(dtype, _VARIABLE_WIDTH_TYPES)
    ]
    return zero_if_null(F.sum(sum(lengths, F.lit(CELL_BYTES * len(leaves)))))


def _get_leaf_fields(path: str, dtype: DataType) -> list[tuple[str, DataType]]:
    """Return a column's leaf fields as (path, type). Arrays and maps are rejected as unbounded."""
    if isinstance(dtype, (ArrayType, MapType)):
        raise TypeError(f"the size of {path} cannot be measured")
    if isinstance(dtype, StructType):
        return [
            leaf
            for field in dtype
            for leaf in _get_leaf_fields(f"{path}.{field.name}", field.dataType)
        ]
    return [(path, dtype)]
