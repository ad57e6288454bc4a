"""Top-N, deduplication, union and aggregation helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.scratch import materialize

# `top_n_joined` first tries this many candidates per requested row.
_CANDIDATES_PER_ROW = 2


def top_n(df: DataFrame, limit: int | None, *order: ColumnOrName) -> DataFrame:
    """Sort by `order` and return the first `limit` rows, or all rows if `limit` is None."""
    sorted_df = df.orderBy(*order)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_n_joined(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    limit: int | None,
    *order: ColumnOrName
) -> DataFrame:
    """Return the `top_n` of `df` joined to `lookup_df`. `order` must sort `df` alone, without ties.

    The top candidates are tried first in a broadcast join, so each table is read once and neither
    is shuffled. Falls back to joining all rows if too few candidates match. The candidate join is
    materialized eagerly with every column, so pass only the columns that are needed.
    """
    if limit is not None:
        candidates = F.broadcast(top_n(df, limit * _CANDIDATES_PER_ROW, *order))
        top_df = materialize(
            top_n(lookup_df.join(candidates, key), limit, *order)
        ).coalesce(1)
        if top_df.count() == limit:
            return top_n(top_df, limit, *order)
    return top_n(df.join(lookup_df, key), limit, *order)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first `n` rows, numbered from 1 in `rank_col`.

    Spark limits every group to `n` rows per task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("long"))


def top_two_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `order` columns of each key's two lowest rows as `best` and `runner_up`."""
    sort_key = F.struct(*order)
    return (
        top_n_per_group(df, keys, order, 2, "_place")
        .groupBy(*keys)
        .agg(
            F.min(sort_key).alias("best"),
            F.when(F.count("*") > 1, F.max(sort_key)).alias("runner_up"),
        )
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order` values."""
    return _one_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order` values."""
    return _one_per_key(df, keys, order, F.max)


def pareto_frontier(
    cheapest_df: DataFrame, keys: Sequence[str], days_col: str, cost_col: str
) -> DataFrame:
    """Return the rows that cost less than every row with the same key and fewer days.

    `cheapest_df` must hold only the cheapest row per key and `days_col` value. That bounds each
    window partition to one row per day, however many rows the key originally had.
    """
    faster_window = (
        Window.partitionBy(*keys)
        .orderBy(days_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_pareto_optimal = F.coalesce(
        F.col(cost_col) < F.min(cost_col).over(faster_window), F.lit(True)
    )
    return (
        cheapest_df.withColumn("_unbeaten", is_pareto_optimal)
        .where("_unbeaten")
        .drop("_unbeaten")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name in `label_col` and a `row_count` of 1.

    Each name also gets a placeholder row of nulls with a `row_count` of 0. A single aggregation by
    `label_col` then covers every DataFrame, including empty ones, instead of one shuffle for each.
    """
    spark = next(iter(dfs.values())).sparkSession
    labels_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dfs))).alias(label_col)
    )
    labelled_dfs = [
        df.withColumns({label_col: F.lit(name), "row_count": F.lit(1)})
        for name, df in dfs.items()
    ]
    return union_all([labels_df.withColumn("row_count", F.lit(0)), *labelled_dfs])


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum every other column, preserving column names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(df.columns)
