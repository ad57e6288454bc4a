"""Running totals, ranks, ids and medians over groups of any size.

A window sorts each group in a single task. That works for groups bounded by a date range, but
not for skewed data where one medicine, supplier or stock row may account for a third of a table.
Such hot groups are range-partitioned on their sort order; each range runs its own window, and
the result is combined with the aggregate of the preceding ranges. Other groups use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.functions.amounts import zero_if_null
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.operators.selection import union_all
from rxshelf.scratch import materialize

# Session config: the maximum rows of one group that a single task may sort. Defaults to twice
# the average rows per shuffle partition, and at least DEFAULT_GROUP_ROWS.
MAX_GROUP_ROWS_SETTING = "spark.rxshelf.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Group sizes are estimated from a sample in which a hot group has at least about this many rows.
_HOT_KEY_SAMPLE_ROWS = 1_000

_RANGE_ID_COLUMN = "_range"
_GLOBAL_KEY_COLUMN = "_all"

SortDirection = Callable[[ColumnOrName], Column]


class RunningAggregate(NamedTuple):
    """A value, its aggregate function, and a function that merges two partial aggregates."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum, which is 0 over an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum, which is null over an empty window."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum, which is null over an empty window."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ascending within each group. Created by `in_order` or `in_bounded_groups`."""

    _parts: Sequence[DataFrame]
    _keys: Sequence[str]
    _order: Sequence[ColumnOrName]

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return union_all(
            part.drop(_RANGE_ID_COLUMN, _GLOBAL_KEY_COLUMN) for part in self._parts
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows by a condition."""
        return replace(self, _parts=[part.where(condition) for part in self._parts])

    def before(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add columns that aggregate the preceding rows in the group, excluding the current row."""
        return replace(
            self, _parts=[self._scan(part, aggregates, F.asc) for part in self._parts]
        )

    def after(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add columns that aggregate the following rows in the group, excluding the current row."""
        return replace(
            self, _parts=[self._scan(part, aggregates, F.desc) for part in self._parts]
        )

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: SortDirection,
    ) -> DataFrame:
        keys = list(self._keys)
        carry_values = dict.fromkeys(aggregates, F.lit(None))
        if _RANGE_ID_COLUMN in rows.columns:
            keys.append(_RANGE_ID_COLUMN)
            rows = lookup_join(
                rows,
                F.broadcast(self._carries(rows, aggregates, direction)),
                keys,
                "left",
            )
            carry_values = {name: F.col("_carry")[name] for name in aggregates}
        window = _preceding_rows_window(keys, self._order, direction)
        running_cols = {
            name: spec.combine(
                spec.aggregate(spec.value).over(window), carry_values[name]
            )
            for name, spec in aggregates.items()
        }
        return rows.withColumns(running_cols).drop("_carry")

    def _carries(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: SortDirection,
    ) -> DataFrame:
        """Compute the aggregates carried into each range from the group's preceding ranges.

        Only one group can span a range boundary, so there is at most one row per range.
        """
        per_range = rows.groupBy(*self._keys, _RANGE_ID_COLUMN).agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        window = _preceding_rows_window(self._keys, [_RANGE_ID_COLUMN], direction)
        preceding_aggs = F.struct(
            *(
                spec.aggregate(name).over(window).alias(name)
                for name, spec in aggregates.items()
            )
        )
        carry = F.when(F.count("*").over(window) > 0, preceding_aggs).alias("_carry")
        return per_range.select(*self._keys, _RANGE_ID_COLUMN, carry).where(
            F.col("_carry").isNotNull()
        )


def in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> OrderedGroups:
    """Prepare rows for running aggregates. `order` must be unique within each group.

    Without keys, all rows form one group. Materializes the rows eagerly to estimate group sizes.
    """
    if not keys:
        single_group_df = rows.withColumn(_GLOBAL_KEY_COLUMN, F.lit(True))
        return OrderedGroups(
            [_partition_by_range(single_group_df, order)], [_GLOBAL_KEY_COLUMN], order
        )
    regular_df, hot_df = split_hot_groups(rows, keys)
    parts = (
        [regular_df]
        if hot_df is None
        else [regular_df, _partition_by_range(hot_df, [*keys, *order])]
    )
    return OrderedGroups(parts, keys, order)


def in_bounded_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> OrderedGroups:
    """Lazy variant of `in_order` for groups known to be small, such as one row per day."""
    return OrderedGroups([rows], keys, order)


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize the rows and split them into regular groups and hot groups (None if absent)."""
    rows = materialize(rows)
    if not has_hot_group(rows, keys):
        return rows, None
    hot_keys = materialize_and_broadcast_if_small(_find_hot_keys(rows, keys))
    return lookup_join(rows, hot_keys, keys, "left_anti"), lookup_join(
        rows, hot_keys, keys, "left_semi"
    )


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group has too many rows for one task to sort."""
    exceeds_limit = F.max("_size") > _max_group_rows(rows, F.sum("_size"))
    return bool(_estimate_group_sizes(rows, keys).agg(exceeds_limit).first()[0])


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_ids(
    rows: DataFrame, id_col: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Prepend a column `id_col` of consecutive ids, assigned in `order_by` order from `start`."""
    numbered_df = in_order(rows, [], order_by).before(_earlier=total(F.lit(1))).rows
    return numbered_df.select((F.col("_earlier") + start).alias(id_col), *rows.columns)


def with_ranks(rows: DataFrame, keys: Sequence[str], **ranked_by: str) -> DataFrame:
    """Add ascending ranks within each group, one per named column. Ties share a rank."""
    regular_df, hot_df = split_hot_groups(rows, keys)
    window = Window.partitionBy(*keys)
    regular_df = regular_df.withColumns(
        {
            name: F.rank().over(window.orderBy(sort_col)).cast("long")
            for name, sort_col in ranked_by.items()
        }
    )
    if hot_df is None:
        return regular_df
    ranked_df = hot_df
    for name, sort_col in ranked_by.items():
        cumulative_counts = (
            _value_counts(hot_df, keys, sort_col).before(_below=total("count")).rows
        )
        ranks = cumulative_counts.select(
            *keys, sort_col, (F.col("_below") + 1).alias(name)
        )
        ranked_df = lookup_join(ranked_df, ranks, [*keys, sort_col])
    return regular_df.unionByName(ranked_df)


def compute_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `row_count` and exact `median`, averaging the middle two for even counts."""
    counts = _value_counts(rows, keys, value_col)
    cumulative_counts = (
        counts.before(_below=total("count")).after(_above=total("count")).rows
    )
    group_size = F.col("_below") + F.col("count") + F.col("_above")
    middle_df = cumulative_counts.where(
        F.greatest("_below", "_above") * 2 <= group_size
    )
    return middle_df.groupBy(*keys).agg(
        F.max(group_size).alias("row_count"), F.avg(value_col).alias("median")
    )


def _value_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> OrderedGroups:
    return in_order(rows.groupBy(*keys, value_col).count(), keys, [value_col])


def _partition_by_range(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    # Range boundaries are resampled each time the plan runs; checkpoint to keep them stable.
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sizes = _estimate_group_sizes(rows, keys)
    row_count = sizes.select(F.sum("_size")).scalar()
    return sizes.where(F.col("_size") > _max_group_rows(rows, row_count)).select(*keys)


def _estimate_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the `_size` of the larger groups. Sampling affects the sort strategy, never results."""
    min_limit = _get_configured_group_limit(rows) or DEFAULT_GROUP_ROWS
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / min_limit)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_size"))
    )


def _max_group_rows(rows: DataFrame, row_count: Column) -> Column:
    if limit := _get_configured_group_limit(rows):
        return F.lit(limit)
    return F.greatest(
        row_count * 2 / get_shuffle_partitions(rows), F.lit(DEFAULT_GROUP_ROWS)
    )


def _get_configured_group_limit(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, "0"))


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[ColumnOrName], direction: SortDirection
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
