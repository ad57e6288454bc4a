"""Backtests of the reorder rules against historical sales."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.clock import HISTORY_DAYS
from rxshelf.demand.totals import daily_history, daily_demand_stats, daily_sales
from rxshelf.functions.amounts import zero_if_null
from rxshelf.operators.ordered import get_shuffle_partitions
from rxshelf.procurement.offers import fastest_lead_time
from rxshelf.procurement.reorder import (
    SAFETY_DAYS,
    SAFETY_Z_SCORE,
    recommended_quantity,
    reorder_point,
    stored_reorder_levels,
)


def reorder_rule_backtest(
    sales: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
    safety_days: int = SAFETY_DAYS,
) -> DataFrame:
    """Measure how often lead-time demand would have exceeded the recommended quantity.

    Each period is a sliding window of `lead_time_days` within the history. A medicine's selling
    days in the history, at most `history_days`, are collected into an array, so all windows are
    evaluated in one row. Sales outside the history contribute only to the daily rate.
    """
    lead_time = F.col("lead_time_days")
    periods = F.col("periods")
    day_index = F.datediff("sale_date", F.lit(clock.days_ago(as_of, history_days - 1)))
    units = zero_if_null("day_qty")
    selling_day = F.when(
        day_index.between(0, history_days - 1),
        _long_struct(day=day_index, day_qty=units),
    )
    return (
        daily_sales(sales)
        # Set the partition count, or Spark would coalesce based on the far smaller compressed size.
        .repartition(get_shuffle_partitions(sales), "medicine_id")
        .withColumn("selling_day", selling_day)
        .groupBy("medicine_id")
        .agg(
            F.collect_list("selling_day").alias("selling_days"),
            (F.sum(units) / history_days).alias("daily_rate"),
        )
        .join(
            fastest_lead_time(suppliers).where(lead_time.between(1, history_days)),
            "medicine_id",
        )
        .withColumn(
            "recommended_qty", recommended_quantity(F.col("daily_rate"), safety_days)
        )
        .withColumn("periods", history_days + 1 - lead_time)
        .withColumn(
            "outcome",
            _sliding_window_demand(lead_time, periods, F.col("recommended_qty")),
        )
        .select(
            "medicine_id",
            lead_time,
            "recommended_qty",
            periods,
            "outcome.short_periods",
            "outcome.worst_demand",
        )
        .withColumn("service_level", (periods - F.col("short_periods")) / periods)
    )


def reorder_level_backtest(
    sales: DataFrame,
    suppliers: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
    safety_days: int = SAFETY_DAYS,
    z_score: float = SAFETY_Z_SCORE,
) -> DataFrame:
    """Compute the historical fill rate under the `stored` and `derived` reorder levels.

    Stock starts at the order-up-to level: the reorder level plus one recommended quantity. When a
    day's sales leave it below the reorder level and nothing is on order, it is replenished to the
    order-up-to level from the fastest offer. Unmet demand is lost. Each step depends on the
    previous one, so a medicine's selling days, at most `history_days`, are collected into an array
    and folded.
    """
    selling_days = F.sort_array(F.collect_list(F.struct("day", "day_qty"))).alias(
        "selling_days"
    )
    levels = {
        "stored": F.col("stored_reorder_level"),
        "derived": F.ceil(reorder_point(z_score)),
    }
    policies = F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    quantity = F.greatest(
        recommended_quantity(F.col("mean_daily"), safety_days), F.lit(1)
    )
    reorder_level = F.col("reorder_level")
    demand = F.col("demand")
    return (
        daily_history(sales, as_of, history_days)
        .groupBy("medicine_id")
        .agg(
            selling_days,
            F.sum("day_qty").alias("demand"),
            *daily_demand_stats(history_days)
        )
        .join(fastest_lead_time(suppliers), "medicine_id")
        .join(stored_reorder_levels(inventory), "medicine_id")
        .select("*", F.explode(policies).alias("policy", "reorder_level"))
        .withColumn("outcome", _simulate_stock(reorder_level, reorder_level + quantity))
        .select(
            "medicine_id",
            "policy",
            reorder_level,
            demand,
            "outcome.orders",
            "outcome.lost_units",
        )
        .withColumn("fill_rate", (demand - F.col("lost_units")) / demand)
    )


def _long_struct(**fields: Column | int | None) -> Column:
    return F.struct(
        *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
    )


def _sliding_window_demand(
    lead_time: Column, periods: Column, quantity: Column
) -> Column:
    """Compute a medicine's `short_periods` and `worst_demand` from its `selling_days`.

    Demand changes only when a selling day enters or exits the sliding window, so only those events
    are folded. Each event accounts for all periods since the previous one.
    """

    def to_entry_event(sale: Column) -> Column:
        period = F.greatest(sale["day"] - lead_time + 1, F.lit(0))
        return _long_struct(period=period, change=sale["day_qty"])

    def to_exit_event(sale: Column) -> Column:
        return _long_struct(
            period=F.least(sale["day"] + 1, periods), change=-sale["day_qty"]
        )

    def apply_event(state: Column, event: Column) -> Column:
        elapsed = event["period"] - state["period"]
        demand = state["demand"]
        return _long_struct(
            period=event["period"],
            demand=demand + event["change"],
            short_periods=state["short_periods"]
            + F.when(demand > quantity, elapsed).otherwise(0),
            worst_demand=F.greatest(state["worst_demand"], F.when(elapsed > 0, demand)),
        )

    events = F.concat(
        F.transform("selling_days", to_entry_event),
        F.transform("selling_days", to_exit_event),
        F.array(_long_struct(period=periods, change=0)),
    )
    initial_state = _long_struct(period=0, demand=0, short_periods=0, worst_demand=None)
    return F.aggregate(F.sort_array(events), initial_state, apply_event)


def _simulate_stock(reorder_level: Column, order_up_to_level: Column) -> Column:
    """Simulate a medicine's stock over its `selling_days` and return the final state."""

    def simulate_day(state: Column, sale: Column) -> Column:
        in_transit = F.when(
            state["due_day"] > sale["day"], state["on_order"]
        ).otherwise(0)
        balance = state["on_hand"] + state["on_order"] - in_transit - sale["day_qty"]
        on_hand = F.greatest(balance, F.lit(0))
        should_reorder = (in_transit == 0) & (on_hand < reorder_level)
        due_day = sale["day"] + F.col("lead_time_days")
        return _long_struct(
            on_hand=on_hand,
            on_order=F.when(should_reorder, order_up_to_level - on_hand).otherwise(
                in_transit
            ),
            due_day=F.when(in_transit == 0, due_day).otherwise(state["due_day"]),
            orders=state["orders"] + should_reorder.cast("long"),
            lost_units=state["lost_units"] + F.greatest(-balance, F.lit(0)),
        )

    initial_state = _long_struct(
        on_hand=order_up_to_level, on_order=0, due_day=0, orders=0, lost_units=0
    )
    return F.aggregate("selling_days", initial_state, simulate_day)
