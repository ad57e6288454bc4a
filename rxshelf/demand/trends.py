"""Demand trends, forecasts and change point detection per medicine.

Days without sales count as 0 but are never materialized: each result is computed from aggregates
over the days with sales only.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.clock import HISTORY_DAYS
from rxshelf.demand.totals import daily_history, daily_sales
from rxshelf.functions.dates import clip_to_range

# Tolerance for floating-point rounding error.
_EPSILON = 1e-9


def demand_trend_fit(
    sales: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
    ahead_days: int = 30,
) -> DataFrame:
    """Fit a least-squares line to each medicine's daily units and project future demand."""
    n = history_days
    mean_day = (n - 1) / 2
    day_sum_squares = n * (n * n - 1) / 12
    sum_cross_products = F.sum((F.col("day") - mean_day) * F.col("day_qty"))
    selling_days = F.count("*")
    selling_mean = F.avg("day_qty")
    sum_squares = selling_days * (
        F.var_pop("day_qty") + selling_mean**2 * (n - selling_days) / n
    )
    stats = (
        daily_history(sales, as_of, n)
        .groupBy("medicine_id")
        .agg(
            (F.sum("day_qty") / n).alias("mean"),
            (sum_cross_products / day_sum_squares).alias("slope"),
            sum_squares.alias("spread"),
        )
    )
    slope = F.col("slope")
    intercept = F.col("mean") - slope * mean_day
    projected = (intercept + slope * (n + (ahead_days - 1) / 2)) * ahead_days
    return stats.select(
        "medicine_id",
        _snap_to_zero(slope).alias("slope"),
        _snap_to_zero(intercept).alias("intercept"),
        _snap_to_zero(F.try_divide(slope * slope * day_sum_squares, "spread")).alias(
            "r_squared"
        ),
        _snap_to_zero(F.greatest(projected, F.lit(0.0))).alias(
            f"next_{ahead_days}d_units"
        ),
    )


def intermittent_demand_forecast(
    sales: DataFrame, as_of: datetime, alpha: float = 0.1
) -> DataFrame:
    """Forecast daily demand with Croston's method: smoothed demand size over smoothed interval.

    Exponential smoothing is computed as a sum weighted by each value's age, so no loop is needed.
    """
    newest_first = Window.partitionBy("medicine_id").orderBy(F.desc("sale_date"))
    daily = daily_sales(
        sales.where(F.col("sale_date") <= clock.today(as_of))
    ).withColumns(
        {
            "decay": F.pow(F.lit(1 - alpha), F.row_number().over(newest_first) - 1),
            "gap": F.datediff("sale_date", F.lead("sale_date").over(newest_first)),
            "is_first_gap": F.lead("sale_date", 2).over(newest_first).isNull(),
        }
    )

    def smooth(col_name: str, is_first: Column) -> Column:
        return F.sum(
            F.col(col_name) * F.col("decay") * F.when(is_first, 1.0).otherwise(alpha)
        )

    return (
        daily.groupBy("medicine_id")
        .agg(
            F.count("*").alias("selling_days"),
            smooth("day_qty", F.col("gap").isNull()).alias("smoothed_size"),
            smooth("gap", F.col("is_first_gap")).alias("smoothed_gap"),
        )
        .where(F.col("selling_days") >= 2)
        .withColumn("daily_forecast", F.col("smoothed_size") / F.col("smoothed_gap"))
    )


def demand_shift_detection(
    sales: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
    min_selling_days: int = 30,
    min_segment_days: int = 28,
) -> DataFrame:
    """Find the change point in mean daily demand for each regularly sold medicine.

    Selects the two-segment split that minimizes squared error. Ties go to the earliest split.
    """
    split = F.col("split")
    units_before = F.col("before")
    units = F.col("units")

    # A split reduces the squared error in proportion to imbalance^2 / weight.
    def compute_gain_terms(
        split_day: Column, units_sold: Column
    ) -> tuple[Column, Column]:
        return units_sold * history_days - units * split_day, split_day * (
            history_days - split_day
        )

    def compute_gain(side: str) -> Column:
        imbalance, weight = compute_gain_terms(
            F.col(side)["split"], F.col(side)["before"]
        )
        return imbalance / weight * imbalance

    # Prefilter the best splits using doubles, then rank them with exact division.
    daily = daily_history(sales, as_of, history_days)
    candidates = (
        _with_candidate_splits(daily, min_segment_days, history_days - min_segment_days)
        .where(F.col("selling_days") >= min_selling_days)
        .withColumn(
            "gain", F.greatest(compute_gain("opening"), compute_gain("closing"))
        )
        .withColumn("best_gain", F.max("gain").over(Window.partitionBy("medicine_id")))
        .where(F.col("gain") >= F.col("best_gain") * (1 - _EPSILON))
        .select("medicine_id", units, F.inline(F.array("opening", "closing")))
        .where(split.isNotNull())
    )
    imbalance, weight = compute_gain_terms(split, units_before)
    squared = imbalance.cast("decimal(19,0)") * imbalance.cast("decimal(19,0)")
    remainder = (squared % weight).cast("long")
    rank_key = F.struct((squared - remainder) / weight, remainder / weight, -split)
    best_splits = candidates.groupBy("medicine_id").agg(
        F.max_by(F.struct(split, units_before, units), rank_key).alias("best")
    )
    first_day = F.lit(clock.days_ago(as_of, history_days - 1))
    return best_splits.select("medicine_id", "best.*").select(
        "medicine_id",
        F.date_add(first_day, split.cast("int")).alias("shift_date"),
        (units_before / split).alias("mean_before"),
        ((units - units_before) / (history_days - split)).alias("mean_after"),
    )


def _with_candidate_splits(
    daily: DataFrame, min_split: int, max_split: int
) -> DataFrame:
    """Add per-medicine totals and splits before (`opening`) and after (`closing`) each selling day.

    The gain is convex over a gap without sales, so only the gap's endpoints need checking. An
    out-of-range split is clipped to the allowed range, or is null if that moves it to another gap.
    """
    by_date = Window.partitionBy("medicine_id").orderBy("day")
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = F.col("day")
    day_qty = F.col("day_qty")
    cumulative_qty = F.col("through")

    def build_split(
        split_day: Column, lower: Column, upper: Column, qty_before: Column
    ) -> Column:
        clipped = clip_to_range(split_day, range(min_split, max_split))
        in_gap = (clipped > lower) & (clipped <= upper)
        return F.struct(
            F.when(in_gap, clipped).alias("split"), qty_before.alias("before")
        )

    windowed = daily.withColumns(
        {
            "units": F.sum(day_qty).over(full_window),
            "selling_days": F.count("*").over(full_window),
            "through": F.sum(day_qty).over(by_date),
            "previous_day": F.lag(day, default=-1).over(by_date),
            "next_day": F.lead(day, default=max_split).over(by_date),
        }
    )
    return windowed.withColumns(
        {
            "opening": build_split(
                day, F.col("previous_day"), day, cumulative_qty - day_qty
            ),
            "closing": build_split(day + 1, day, F.col("next_day"), cumulative_qty),
        }
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
