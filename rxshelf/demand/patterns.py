"""Demand classification, bulk order detection, launch cohorts and market concentration."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.clock import HISTORY_DAYS
from rxshelf.demand.totals import daily_history, units_sold
from rxshelf.functions.dates import month_key, month_start
from rxshelf.functions.text import ingredient_of
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.operators.ordered import compute_medians

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
_ADI_THRESHOLD_DAYS = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def demand_pattern_classes(
    sales: DataFrame, as_of: datetime, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Classify medicines with at least two selling days by demand interval and variability.

    `smooth` demand suits a simple average. `intermittent` demand has a high average demand
    interval (ADI), `erratic` demand has highly variable daily units, and `lumpy` demand has both.
    `size_variation` is the squared coefficient of variation (CV) of the units per selling day.
    """
    days = F.count("*")
    units = F.col("day_qty").cast("double")
    has_high_adi = F.col("mean_gap_days") > _ADI_THRESHOLD_DAYS
    has_high_cv = F.col("size_variation") > _CV_SQUARED_THRESHOLD
    pattern = (
        F.when(has_high_adi & has_high_cv, "lumpy")
        .when(has_high_adi, "intermittent")
        .when(has_high_cv, "erratic")
        .otherwise("smooth")
    )
    squared_total = F.sum(units) * F.sum(units)
    return (
        daily_history(sales, as_of, history_days)
        .groupBy("medicine_id")
        .agg(
            days.alias("selling_days"),
            F.try_divide(F.max("day") - F.min("day"), days - 1).alias("mean_gap_days"),
            ((days * F.sum(units * units) - squared_total) / squared_total).alias(
                "size_variation"
            ),
        )
        .where(F.col("selling_days") >= 2)
        .withColumn("pattern", pattern)
    )


def bulk_orders(sales: DataFrame, factor: float = 10, min_sales: int = 5) -> DataFrame:
    """Return sales whose quantity exceeds `factor` times the medicine's median.

    Only medicines with at least `min_sales` sales are considered. A single bulk order can be
    mistaken for a spike, and inflates the demand rate used for reorder quantities.
    """
    quantity = F.col("quantity_sold")
    median = F.col("median")
    medians = compute_medians(sales, ["medicine_id"], "quantity_sold").where(
        F.col("row_count") >= min_sales
    )
    # Every median is at least 1, so small sales can be filtered out at the scan.
    large_sales = sales.where(quantity > factor)
    return (
        lookup_join(
            large_sales,
            materialize_and_broadcast_if_small(medians.drop("row_count")),
            "medicine_id",
        )
        .where(quantity > median * factor)
        .select(
            "transaction_id",
            "medicine_id",
            "sale_date",
            quantity,
            median.alias("median_sold"),
        )
    )


def launch_cohorts(sales: DataFrame) -> DataFrame:
    """Group medicines into cohorts by month of first sale and aggregate monthly sales per cohort.

    `selling_share` is the fraction of the cohort with any sales that month. The earliest cohort
    also includes medicines launched before the sales history begins.
    """
    cohort = F.min("month").over(Window.partitionBy("medicine_id"))
    months_since_launch = (
        F.months_between("month", "cohort").cast("long").alias("months_on")
    )
    cohort_size = F.max("medicines_sold").over(Window.partitionBy("cohort"))
    return (
        units_sold(sales.withColumn("month", month_start("sale_date")), "month")
        .withColumn("cohort", cohort)
        .groupBy("cohort", months_since_launch)
        .agg(
            F.count("*").alias("medicines_sold"),
            F.sum("quantity_sold").alias("units_sold"),
        )
        .withColumn("selling_share", F.col("medicines_sold") / cohort_size)
        .withColumn("cohort", month_key("cohort"))
    )


def ingredient_concentration(sales: DataFrame, medicines: DataFrame) -> DataFrame:
    """Compute manufacturer concentration for each primary ingredient.

    `concentration` is the Herfindahl index: the sum of the manufacturers' squared unit shares,
    or 1 for a monopoly. Names are matched exactly, and medicines with a null ingredient or
    manufacturer are excluded.
    """
    ingredient = ingredient_of("short_composition1").alias("ingredient")
    manufacturer_totals = (
        units_sold(sales)
        .join(medicines, "medicine_id")
        .groupBy(ingredient, "manufacturer_name")
        .agg(F.sum("quantity_sold").alias("units"))
        .dropna()
    )
    units = F.col("units")
    total_units = F.sum("units")
    top_manufacturer = F.min(F.struct(-units, "manufacturer_name"))["manufacturer_name"]
    return manufacturer_totals.groupBy("ingredient").agg(
        F.count("*").alias("manufacturers"),
        total_units.alias("units_sold"),
        top_manufacturer.alias("leading_manufacturer"),
        (F.max(units) / total_units).alias("leader_share"),
        (F.sum(units**2) / total_units**2).alias("concentration"),
    )
