"""Daily and weekly demand spike detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.demand.totals import daily_sales, units_sold
from rxshelf.functions.amounts import exceeds, zero_if_null, rounded_ratio
from rxshelf.functions.dates import week_start
from rxshelf.functions.text import ingredient_of
from rxshelf.operators.selection import top_n


def is_spike(
    units: Column,
    baseline_sum: Column,
    periods: Column,
    factor: float = 2,
    min_avg: float = 1,
) -> Column:
    """Check whether `units` exceeds `factor` times the baseline mean.

    The mean, `baseline_sum / periods`, must also exceed `min_avg`. Uses integer arithmetic so that
    a value exactly at the threshold is never a spike.
    """
    return exceeds(units * periods, factor, baseline_sum) & exceeds(
        baseline_sum, min_avg, periods
    )


def find_spiking_medicines(
    sales: DataFrame,
    medicines: DataFrame,
    factor: float = 2,
    min_avg: float = 1,
    limit: int | None = 25,
) -> DataFrame:
    """Return the top `limit` spiking medicines by peak multiplier, or all if `limit` is None.

    Each row includes the medicine's `name`, total `units` and number of selling `days`.
    """
    day_qty = F.col("day_qty")
    units = F.col("units")
    days = F.col("days")
    daily_totals = daily_sales(sales)
    medicine_stats = daily_totals.groupBy("medicine_id").agg(
        F.sum(day_qty).alias("units"),
        F.count("*").alias("days"),
        F.max(day_qty).alias("day_qty"),
    )
    has_spike = is_spike(day_qty, units, days, factor, min_avg)
    spiking = medicine_stats.where(has_spike).join(medicines, "medicine_id")
    if limit is not None:
        with_peak = spiking.withColumn(
            "peak", rounded_ratio(day_qty * days, units, places=2)
        )
        spiking = top_n(with_peak, limit, F.desc("peak"), "medicine_id")
    return spiking.select("medicine_id", "name", "units", "days")


def sales_spikes(
    sales: DataFrame,
    medicines: DataFrame,
    factor: float = 2,
    min_avg: float = 1,
    limit: int | None = 25,
    spiking: DataFrame | None = None,
) -> DataFrame:
    """Return the top spikes: days when a medicine sold over `factor` times its selling-day mean.

    The top `limit` spikes all belong to the top `limit` medicines by peak multiplier. Those are
    found by aggregation, which avoids sorting or reshuffling the daily totals. If the result of
    `find_spiking_medicines` is already available, pass it as `spiking`; `sales` then only needs to
    cover those medicines.
    """
    day_qty = F.col("day_qty")
    units = F.col("units")
    days = F.col("days")
    if spiking is None:
        spiking = find_spiking_medicines(sales, medicines, factor, min_avg, limit)
    spike_days = (
        daily_sales(sales)
        .join(spiking if limit is None else F.broadcast(spiking), "medicine_id")
        .where(is_spike(day_qty, units, days, factor, min_avg))
        .select(
            "medicine_id",
            "name",
            "sale_date",
            day_qty,
            rounded_ratio(units, days, places=2).alias("daily_avg"),
            rounded_ratio(day_qty * days, units, places=2).alias("spike_multiplier"),
        )
    )
    return top_n(
        spike_days, limit, F.desc("spike_multiplier"), "medicine_id", "sale_date"
    )


def trailing_spike_episodes(
    sales: DataFrame,
    factor: float = 2,
    baseline_days: int = 28,
    min_selling_days: int = 7,
) -> DataFrame:
    """Find runs of consecutive spike days, using only prior selling days as each day's baseline."""
    day_number = F.unix_date("sale_date")
    by_date = Window.partitionBy("medicine_id").orderBy("day_number")
    day_qty = F.col("day_qty")
    units = F.col("units")
    days = F.col("days")

    # Subtract running totals: Spark recomputes a sliding frame for every row, but updates an
    # expanding frame incrementally.
    def sum_over_baseline(value: Column) -> Column:
        before_baseline = by_date.rangeBetween(
            Window.unboundedPreceding, -baseline_days - 1
        )
        return (
            F.sum(value).over(by_date)
            - value
            - zero_if_null(F.sum(value).over(before_baseline))
        )

    return (
        daily_sales(sales)
        .withColumn("day_number", day_number)
        .withColumns(
            {"units": sum_over_baseline(day_qty), "days": sum_over_baseline(F.lit(1))}
        )
        .where((days >= min_selling_days) & exceeds(day_qty * days, factor, units))
        .withColumn("episode", F.col("day_number") - F.row_number().over(by_date))
        .groupBy("medicine_id", "episode")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.sum(day_qty).alias("episode_units"),
            F.max(day_qty * days / units).alias("peak_multiplier"),
        )
        .drop("episode")
    )


def ingredient_outbreak_signal(
    sales: DataFrame,
    medicines: DataFrame,
    factor: float = 2,
    min_avg: float = 1,
    baseline_weeks: int = 8,
) -> DataFrame:
    """Find weeks when an ingredient's units across all brands spike above its trailing mean."""
    ingredient_array = F.array(
        ingredient_of("short_composition1"), ingredient_of("short_composition2")
    )
    ingredient = F.explode(F.array_distinct(ingredient_array)).alias("ingredient")
    ingredients = medicines.select("medicine_id", ingredient)
    weekly_totals = (
        units_sold(
            sales.withColumn("week_start", week_start("sale_date")), "week_start"
        )
        .join(ingredients.dropna(), "medicine_id")
        .groupBy("ingredient", "week_start")
        .agg(
            F.sum("quantity_sold").alias("week_units"),
            F.count("*").alias("medicines_sold"),
        )
        .withColumn("day_number", F.unix_date("week_start"))
    )
    by_week = Window.partitionBy("ingredient").orderBy("day_number")
    baseline_days = 7 * baseline_weeks
    with_baseline = weekly_totals.withColumns(
        {
            "usual": zero_if_null(
                F.sum("week_units").over(by_week.rangeBetween(-baseline_days, -1))
            ),
            "days_on_sale": F.col("day_number") - F.first("day_number").over(by_week),
        }
    )
    has_spike = is_spike(
        F.col("week_units"), F.col("usual"), F.lit(baseline_weeks), factor, min_avg
    )
    return with_baseline.where(
        (F.col("days_on_sale") >= baseline_days) & has_spike
    ).select(
        "ingredient",
        "week_start",
        "week_units",
        (F.col("usual") / baseline_weeks).alias("baseline_units"),
        "medicines_sold",
    )
