"""Approximate demand metrics from mergeable sketches, for use where bounded error is acceptable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.demand.totals import daily_sales, units_sold
from rxshelf.functions.dates import month_key, month_start

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

_PERCENTILES = (50, 90, 99)


def approx_medicines_sold(sales: DataFrame, medicines: DataFrame) -> DataFrame:
    """Estimate distinct medicines sold per manufacturer and season, with an `All` rollup."""
    return (
        sales.groupBy("medicine_id", "season")
        .count()
        .join(medicines, "medicine_id")
        .withColumn("season", F.explode(F.array("season", F.lit("All"))))
        .groupBy("manufacturer_name", "season")
        .agg(
            F.sum("count").alias("transactions"),
            F.hll_sketch_estimate(_medicine_sketch()).alias("approx_medicines"),
        )
    )


def daily_assortment_sketches(sales: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of the medicines sold per date, to store and merge over any range."""
    return sales.groupBy("sale_date").agg(_medicine_sketch().alias("sketch"))


def rolling_assortment(sketches: DataFrame) -> DataFrame:
    """Estimate distinct medicines sold over the 1, 7 and 91 days ending on each sketch date.

    A date may have several sketches, e.g. after late-arriving sales are appended. The 91-day
    window is merged from 13 weekly sketches rather than 91 daily ones.
    """

    def merge_sketches(df: DataFrame, day_offsets: range) -> DataFrame:
        """For each date, union the sketches that end `day_offsets` days before it."""
        exploded = df.withColumn("age", F.explode(F.lit(list(day_offsets))))
        by_end_date = exploded.groupBy(
            F.date_add("sale_date", "age").alias("sale_date")
        )
        return by_end_date.agg(F.hll_union_agg("sketch").alias("sketch"))

    def estimate_count(df: DataFrame, name: str) -> DataFrame:
        return df.select("sale_date", F.hll_sketch_estimate("sketch").alias(name))

    daily = merge_sketches(sketches, range(1))
    weekly = merge_sketches(daily, range(7))
    return (
        estimate_count(daily, "medicines_1d")
        .join(estimate_count(weekly, "medicines_7d"), "sale_date")
        .join(
            estimate_count(merge_sketches(weekly, range(0, 91, 7)), "medicines_90d"),
            "sale_date",
        )
    )


def approx_daily_demand_quantiles(sales: DataFrame) -> DataFrame:
    """Compute nearest-rank quantiles of medicines' daily units for each month.

    Uses a histogram, which merges faster than a quantile sketch and stays small:
    n distinct daily totals require at least n^2/2 units sold.
    """
    month = month_start("sale_date").alias("month")
    histogram = daily_sales(sales).groupBy(month, "day_qty").count()
    by_month = Window.partitionBy("month")
    cum_pct = (
        F.sum("count").over(by_month.orderBy("day_qty"))
        * 100
        / F.sum("count").over(by_month)
    )
    quantiles = [
        F.min(F.when(F.col("percent_reached") >= percent, F.col("day_qty"))).alias(
            f"p{percent}"
        )
        for percent in _PERCENTILES
    ]
    return (
        histogram.withColumn("percent_reached", cum_pct)
        .groupBy("month")
        .agg(
            F.sum("count").alias("medicine_days"),
            *quantiles,
            F.max("day_qty").alias("max_day_qty"),
        )
        .withColumn("month", month_key("month"))
    )


def approx_heavy_sellers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the heavy hitters: medicines with at least `min_share` of a season's units.

    `approx_units` is only guaranteed to be accurate to within 0.1% of the season's units. It is
    currently exact: Spark has no weighted frequent-items sketch, and map-side aggregation is
    faster than a sketch implemented in Python.
    """
    totals = units_sold(sales, "season").withColumnRenamed(
        "quantity_sold", "approx_units"
    )
    season_totals = totals.groupBy("season").agg(
        F.sum("approx_units").alias("season_units")
    )
    return (
        totals.join(F.broadcast(season_totals), "season")
        .where(F.col("approx_units") / F.col("season_units") >= min_share)
        .select("season", "medicine_id", "approx_units", "season_units")
    )


def _medicine_sketch() -> Column:
    return F.hll_sketch_agg("medicine_id", _HLL_BITS)
