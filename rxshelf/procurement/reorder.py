"""Reorder policy: order enough to cover the lead time plus safety days at average daily demand."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.clock import HISTORY_DAYS
from rxshelf.demand.totals import (
    daily_history,
    daily_demand_stats,
    demand_rate,
    units_sold,
)
from rxshelf.functions.amounts import zero_if_null
from rxshelf.functions.money import value_of
from rxshelf.functions.shelf import is_low, is_usable
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.selection import first_per_key, top_n
from rxshelf.procurement.offers import fastest_lead_time

SAFETY_DAYS = 7

# Standard deviations of safety stock needed for a cycle service level of about 95%.
SAFETY_Z_SCORE = 1.65


def recommended_quantity(daily_rate: Column, safety_days: int = SAFETY_DAYS) -> Column:
    """Compute the order quantity in whole units from the row's `lead_time_days`.

    The rule is defined as the truncated sum of two double-precision products. Adding the days
    first would change some results by one: 511 units a year with a 3-day lead time must give 13,
    not 14.
    """
    return (daily_rate * F.col("lead_time_days") + daily_rate * safety_days).cast(
        "long"
    )


def safety_stock(z_score: float = SAFETY_Z_SCORE) -> Column:
    """Compute safety stock in units from `stddev_daily` and `lead_time_days`."""
    return F.col("stddev_daily") * z_score * F.sqrt("lead_time_days")


def reorder_point(z_score: float = SAFETY_Z_SCORE) -> Column:
    """Compute the reorder point: lead time demand at `mean_daily`, plus `safety_stock`."""
    return F.col("mean_daily") * F.col("lead_time_days") + safety_stock(z_score)


def stored_reorder_levels(inventory: DataFrame) -> DataFrame:
    """Sum the reorder levels of each medicine's inventory rows as `stored_reorder_level`."""
    total_reorder_level = F.sum("reorder_level").alias("stored_reorder_level")
    return inventory.groupBy("medicine_id").agg(total_reorder_level)


def count_low_stock_rows(inventory: DataFrame) -> DataFrame:
    """Count low-stock rows per medicine as `low_rows`, omitting medicines with none."""
    return (
        inventory.where(is_low())
        .groupBy("medicine_id")
        .agg(F.count("*").alias("low_rows"))
    )


def reorder_quantity(
    sales: DataFrame,
    medicines: DataFrame,
    inventory: DataFrame,
    suppliers: DataFrame,
    history_days: int = HISTORY_DAYS,
    safety_days: int = SAFETY_DAYS,
    limit: int | None = 30,
) -> DataFrame:
    """Return the low-stock inventory rows with the largest reorder quantities.

    Only medicines with both sales and offers are included. Each row uses its medicine's total
    demand, and stock on hand is not subtracted.
    """
    recommendations = (
        demand_rate(sales, history_days)
        .join(fastest_lead_time(suppliers), "medicine_id")
        .join(medicines, "medicine_id")
        .withColumn(
            "recommended_qty", recommended_quantity(F.col("daily_rate"), safety_days)
        )
    )
    low_stock = lookup_join(inventory.where(is_low()), recommendations, "medicine_id")
    return top_n(
        low_stock, limit, F.desc("recommended_qty"), "medicine_id", "inventory_id"
    ).select(
        "name",
        "stock_quantity",
        "reorder_level",
        F.round("daily_rate", 2).alias("avg_daily_sales"),
        "lead_time_days",
        "recommended_qty",
    )


def purchase_orders(
    inventory: DataFrame,
    medicines: DataFrame,
    sales: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
    safety_days: int = SAFETY_DAYS,
) -> DataFrame:
    """Build one order line per active, low-stock medicine, using its fastest offer."""
    order_by = ["lead_time_days", "unit_cost", "supplier_id"]
    fastest_offers = first_per_key(suppliers, ["medicine_id"], order_by)
    due_date = F.date_add(
        F.lit(clock.today(as_of)), F.col("lead_time_days").cast("int")
    )
    return (
        count_low_stock_rows(inventory)
        .join(medicines.where(~F.col("is_discontinued")), "medicine_id", "left_semi")
        .join(demand_rate(sales, history_days), "medicine_id")
        .join(fastest_offers, "medicine_id")
        .withColumn("order_qty", recommended_quantity(F.col("daily_rate"), safety_days))
        .where(F.col("order_qty") > 0)
        .select(
            "medicine_id",
            "low_rows",
            "supplier_id",
            "supplier_name",
            "order_qty",
            value_of("order_qty", "unit_cost").rupees().alias("order_cost_inr"),
            due_date.alias("due_date"),
        )
    )


def days_of_cover(
    sales: DataFrame,
    inventory: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compare days of unexpired stock with the shortest lead time for each medicine with sales."""
    usable_stock = (
        inventory.where(is_usable(as_of))
        .groupBy("medicine_id")
        .agg(F.sum("stock_quantity").alias("usable_units"))
    )
    quantity_sold = F.col("quantity_sold")
    unit_days = zero_if_null("usable_units") * history_days
    return (
        units_sold(sales)
        .join(usable_stock, "medicine_id", "left")
        .join(fastest_lead_time(suppliers), "medicine_id", "left")
        .select(
            "medicine_id",
            (quantity_sold / history_days).alias("avg_daily_sales"),
            zero_if_null("usable_units").alias("usable_units"),
            (unit_days / quantity_sold).alias("cover_days"),
            "lead_time_days",
            (unit_days < quantity_sold * F.col("lead_time_days")).alias(
                "runs_out_first"
            ),
        )
    )


def safety_stock_levels(
    sales: DataFrame,
    suppliers: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    z_score: float = SAFETY_Z_SCORE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute reorder points from demand variability, alongside the stored reorder levels."""
    return (
        daily_history(sales, as_of, history_days)
        .groupBy("medicine_id")
        .agg(*daily_demand_stats(history_days))
        .join(fastest_lead_time(suppliers), "medicine_id")
        .withColumn("safety_stock", safety_stock(z_score))
        .withColumn("reorder_point", reorder_point(z_score))
        .join(stored_reorder_levels(inventory), "medicine_id", "left")
    )
