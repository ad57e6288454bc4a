"""Greedy allocation of surpluses to deficits in sorted order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_surplus(
    balances: DataFrame, keys: Sequence[str], entity_col: str
) -> DataFrame:
    """Allocate positive `balance`s to negative ones within each group, largest first on each side.

    Returns the keys with `giver`, `taker` and `units`. Cumulative sums map each side to consecutive
    intervals of units, and each overlap of a surplus and a deficit interval is a transfer, which
    avoids joining the two sides. A group has one row per entity, such as a warehouse, and is sorted
    in a single task.
    """
    is_surplus = F.col("balance") > 0
    quantity = F.abs("balance")
    side_window = Window.partitionBy(*keys, is_surplus).orderBy(
        quantity.desc(), entity_col
    )
    intervals = balances.where(F.col("balance") != 0).withColumn(
        "_end", F.sum(quantity).over(side_window)
    )

    sweep_window = Window.partitionBy(*keys).orderBy(
        F.col("_end") - quantity, is_surplus
    )
    interval = F.struct(entity_col, "_end")
    active_intervals = intervals.withColumns(
        {
            "_giver": F.last(F.when(is_surplus, interval), ignorenulls=True).over(
                sweep_window
            ),
            "_taker": F.last(F.when(~is_surplus, interval), ignorenulls=True).over(
                sweep_window
            ),
        }
    ).dropna(subset=["_giver", "_taker"])
    units = F.least("_giver._end", "_taker._end") - (F.col("_end") - quantity)
    return active_intervals.where(units > 0).select(
        *keys,
        F.col("_giver")[entity_col].alias("giver"),
        F.col("_taker")[entity_col].alias("taker"),
        units.alias("units"),
    )
