"""Sales aggregations shared by the other jobs.

Every job pre-aggregates sales with one of these before a join or window function. The sums are
combined map-side and limit skew: even the top seller has at most one row per day.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from rxshelf.operators.selection import sum_by, top_n


def units_sold(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `quantity_sold` by medicine and any additional grouping columns in `extra_keys`.

    The result preserves the input column names, so it can replace `sales` in any job that only
    sums over the retained columns.
    """
    return sales.groupBy("medicine_id", *extra_keys).agg(
        F.sum("quantity_sold").alias("quantity_sold")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Compute `day_qty` and `transactions` per medicine and date, omitting days without sales."""
    return sales.groupBy("medicine_id", "sale_date").agg(
        F.sum("quantity_sold").alias("day_qty"), F.count("*").alias("transactions")
    )


def calendar_sales(sales: DataFrame, tracked_medicines: DataFrame) -> DataFrame:
    """Aggregate `quantity_sold` and `transactions` by date, season and tracked medicine.

    `tracked_medicines` should be small. All other medicines share a null `medicine_id`, so the
    result grows only with the number of dates. It can replace `sales` in any job that sums by
    date, over either all medicines or tracked ones.
    """
    ids = F.broadcast(
        tracked_medicines.select(F.col("medicine_id").alias("_followed")).distinct()
    )
    return (
        sales.join(ids, F.col("medicine_id") == F.col("_followed"), "left")
        .groupBy(F.col("_followed").alias("medicine_id"), "sale_date", "season")
        .agg(
            F.sum("quantity_sold").alias("quantity_sold"),
            F.count("*").alias("transactions"),
        )
    )


def filter_history_window(
    sales: DataFrame, as_of: datetime, history_days: int
) -> DataFrame:
    """Filter sales to the last `history_days` days, up to and including the `as_of` date."""
    first_day = clock.days_ago(as_of, history_days - 1)
    return sales.where(F.col("sale_date").between(first_day, clock.today(as_of)))


def daily_history(sales: DataFrame, as_of: datetime, history_days: int) -> DataFrame:
    """Return `daily_sales` for the history window through `as_of`, with a 0-based `day` index."""
    day = F.datediff("sale_date", F.lit(clock.days_ago(as_of, history_days - 1))).cast(
        "long"
    )
    return daily_sales(filter_history_window(sales, as_of, history_days)).withColumn(
        "day", day
    )


def daily_demand_stats(history_days: int) -> list[Column]:
    """Build the `mean_daily` and `stddev_daily` aggregates for a medicine's `daily_history`."""
    selling_share = F.count("*") / history_days
    # Population variance over all days, counting days without sales as zero.
    variance = selling_share * (
        F.var_pop("day_qty") + F.avg("day_qty") ** 2 * (1 - selling_share)
    )
    return [
        (F.sum("day_qty") / history_days).alias("mean_daily"),
        F.sqrt(variance).alias("stddev_daily"),
    ]


def aggregate_with_selling_days(sales: DataFrame, **sums: Column) -> DataFrame:
    """Compute the named `sums` and count distinct `selling_days` per medicine in a single pass."""
    day = F.unix_date("sale_date")
    bucket_totals = sales.groupBy("medicine_id", bitmap_bucket(day).alias("word")).agg(
        *(expr.alias(name) for name, expr in sums.items()),
        count_distinct_in_bucket(day).alias("selling_days"),
    )
    return sum_by(bucket_totals.drop("word"), "medicine_id")


def season_sales(sales: DataFrame) -> DataFrame:
    """Compute `season_units` per medicine and stored `season` with sales, across all years."""
    return units_sold(sales, "season").withColumnRenamed(
        "quantity_sold", "season_units"
    )


def demand_rate(sales: DataFrame, history_days: int = clock.HISTORY_DAYS) -> DataFrame:
    """Compute each medicine's `daily_rate` as total units / `history_days`, with no date filter."""
    rate = F.col("quantity_sold") / history_days
    return units_sold(sales).select("medicine_id", rate.alias("daily_rate"))


def top_sellers(sales: DataFrame, n: int) -> DataFrame:
    """Return the top `n` medicines by all-time units sold, breaking ties by lowest ID."""
    return top_n(units_sold(sales), n, F.desc("quantity_sold"), "medicine_id")


def named_top_sellers(sales: DataFrame, medicines: DataFrame, n: int) -> DataFrame:
    """Return top sellers' IDs and names with a broadcast hint, as there are at most `n` rows."""
    top_medicines = medicines.join(
        F.broadcast(top_sellers(sales, n)), "medicine_id", "left_semi"
    )
    return F.broadcast(top_medicines.select("medicine_id", "name"))
