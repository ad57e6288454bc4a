"""Fast-mover rankings and sales velocity metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.clock import HISTORY_DAYS, RECENT_DAYS
from rxshelf.demand.totals import daily_history, named_top_sellers, units_sold
from rxshelf.functions.amounts import rounded_ratio, sum_if
from rxshelf.functions.dates import month_start
from rxshelf.operators.selection import top_n_joined, top_n_per_group
from rxshelf.scratch import materialize


def top_fast_movers(
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    days: int = RECENT_DAYS,
    limit: int | None = 20,
) -> DataFrame:
    """Return the top medicines by units sold since `days` days ago, including future dates."""
    recent_totals = (
        sales.where(F.col("sale_date") >= clock.days_ago(as_of, days))
        .groupBy("medicine_id")
        .agg(
            F.sum("quantity_sold").alias("total_sold"),
            F.count("*").alias("n_transactions"),
        )
    )
    sort_keys = [F.desc("total_sold"), "medicine_id"]
    names = medicines.select("medicine_id", "name", "manufacturer_name")
    return top_n_joined(recent_totals, names, "medicine_id", limit, *sort_keys).select(
        "medicine_id", "name", "manufacturer_name", "total_sold", "n_transactions"
    )


def top_movers_series(
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    days: int = RECENT_DAYS,
    limit: int | None = 10,
) -> DataFrame:
    """Return the fast movers as a bar chart series. Medicines with the same name are not merged."""
    return top_fast_movers(sales, medicines, as_of, days, limit).select(
        "name", "total_sold"
    )


def sales_velocity(
    sales: DataFrame,
    medicines: DataFrame,
    window_rows: int = 7,
    top_n: int = 5,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top sellers' daily units with a rolling mean over `window_rows` selling days.

    Pass precomputed `units_sold(sales)` as `totals` to avoid an extra scan of `sales`.
    """
    best_sellers = named_top_sellers(
        sales if totals is None else totals, medicines, top_n
    )
    daily_totals = (
        sales.join(best_sellers, "medicine_id")
        .groupBy("medicine_id", "name", "sale_date")
        .agg(F.sum("quantity_sold").alias("day_qty"))
    )
    by_date = Window.partitionBy("medicine_id").orderBy("sale_date")
    trailing = by_date.rowsBetween(1 - window_rows, 0)
    mean = rounded_ratio(
        F.sum("day_qty").over(trailing), F.count("*").over(trailing), places=2
    )
    return daily_totals.withColumn("rolling_7d_avg", mean).orderBy(
        "medicine_id", "sale_date"
    )


def calendar_sales_velocity(
    sales: DataFrame,
    as_of: datetime,
    window_days: int = 7,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return each medicine's zero-filled daily units since its first sale, with a rolling mean.

    Lag columns are computed on selling days only, then each row is exploded to fill the gap until
    the next sale. This avoids shuffling or sorting the much larger gap-filled series.
    """
    by_date = Window.partitionBy("medicine_id").orderBy("day")
    day = F.col("day")
    days_since_sale = F.col("quiet_days")
    window_units = F.lit(0)
    window_columns = {
        "first_day": F.first(day).over(by_date),
        "gap": (F.lead(day, default=history_days).over(by_date) - day).cast("int"),
    }
    for lag in range(window_days):
        for name in ("day", "day_qty"):
            window_columns[f"{name}_{lag}"] = (
                F.lag(name, lag).over(by_date) if lag else F.col(name)
            )
        is_in_window = F.col(f"day_{lag}") > day + days_since_sale - window_days
        window_units += F.when(is_in_window, F.col(f"day_qty_{lag}")).otherwise(0)
    days_in_window = F.least(
        day + days_since_sale - F.col("first_day") + 1, F.lit(window_days)
    )
    first_date = F.lit(clock.days_ago(as_of, history_days - 1))
    return (
        daily_history(sales, as_of, history_days)
        .withColumns(window_columns)
        .withColumn("quiet_days", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .select(
            "medicine_id",
            F.date_add(first_date, day.cast("int") + days_since_sale).alias(
                "sale_date"
            ),
            F.when(days_since_sale == 0, F.col("day_qty"))
            .otherwise(0)
            .alias("day_qty"),
            (window_units / days_in_window).alias("rolling_7d_avg"),
        )
    )


def fast_mover_backfill(
    sales: DataFrame, days: int = RECENT_DAYS, limit: int = 20
) -> DataFrame:
    """Backfill the fast-mover ranking as of the end of each month with sales.

    A top mover's previous rank may be far outside the top `limit`. It is computed by counting the
    medicines ranked at or above it, which avoids a full sort of each month. Each broadcast has at
    most `limit` rows per month.
    """
    month_end_totals = materialize(_month_end_totals(sales, days))
    report_dates = (
        month_end_totals.where("sold_in_month")
        .agg(F.sort_array(F.collect_set("report_date")).alias("calendar"))
        .select("calendar", F.posexplode("calendar").alias("position", "report_date"))
        .select(
            "report_date",
            F.get("calendar", F.col("position") - 1).alias("previous_date"),
        )
    )
    candidates = month_end_totals.where(F.col("total_sold") > 0).withColumn(
        "standing", F.struct(-F.col("total_sold"), "medicine_id")
    )
    sort_keys = [F.desc("total_sold"), "medicine_id"]
    ranked = top_n_per_group(candidates, ["report_date"], sort_keys, limit, "place")
    top_movers = materialize(ranked.join(F.broadcast(report_dates), "report_date"))

    join_keys = ["previous_date", "medicine_id"]
    prior = candidates.withColumnRenamed("report_date", "previous_date")
    top_movers_prior = prior.join(
        F.broadcast(top_movers.select(join_keys)), join_keys, "left_semi"
    )
    prior_ranks = (
        prior.select("previous_date", F.col("standing").alias("rival"))
        .join(F.broadcast(top_movers_prior), "previous_date")
        .where(F.col("rival") <= F.col("standing"))
        .groupBy(join_keys)
        .agg(F.count("*").alias("previous_place"))
    )
    return top_movers.join(F.broadcast(prior_ranks), join_keys, "left").select(
        "report_date", "place", "medicine_id", "total_sold", "previous_place"
    )


def _month_end_totals(sales: DataFrame, days: int) -> DataFrame:
    """Compute `total_sold` per medicine over each month's last day and the preceding `days`."""
    sale = F.col("sale_date")
    expiry = F.date_add("sale_date", days + 1)
    month_ends_covered = (
        (F.year(expiry) - F.year(sale)) * 12 + F.month(expiry) - F.month(sale)
    )
    sales_with_month = sales.withColumns(
        {"month": month_start(sale), "reach": month_ends_covered}
    )
    offsets = F.sequence(F.lit(0), F.greatest(F.col("reach") - 1, F.lit(0)))
    return (
        units_sold(sales_with_month, "month", "reach")
        .withColumn("offset", F.explode(offsets))
        .groupBy(
            "medicine_id",
            F.last_day(F.add_months("month", "offset")).alias("report_date"),
        )
        .agg(
            sum_if(F.col("offset") < F.col("reach"), "quantity_sold").alias(
                "total_sold"
            ),
            F.bool_or(F.col("offset") == 0).alias("sold_in_month"),
        )
    )
