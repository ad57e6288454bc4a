"""Inventory valuation reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.functions.amounts import zero_if_null, sum_if
from rxshelf.functions.money import Money, value_of
from rxshelf.functions.shelf import (
    expires_within,
    is_low,
    is_overstocked,
    is_usable,
    units_short,
)
from rxshelf.operators.selection import top_n


def stock_units(inventory: DataFrame) -> DataFrame:
    """Return total `stock_units` per medicine across all warehouses, including expired stock."""
    return inventory.groupBy("medicine_id").agg(
        F.sum("stock_quantity").alias("stock_units")
    )


def stock_value() -> Money:
    """Return the value at list price of an inventory row joined to its medicine."""
    return value_of("stock_quantity", "price_inr")


def inventory_value_by_manufacturer(
    inventory: DataFrame, medicines: DataFrame, limit: int | None = 20
) -> DataFrame:
    """Return the top manufacturers by stock value. All metrics exclude unpriced medicines."""
    priced_medicines = medicines.where(F.col("price_inr").isNotNull())
    by_manufacturer = (
        stock_units(inventory)
        .join(priced_medicines, "medicine_id")
        .groupBy("manufacturer_name")
        .agg(
            F.count("*").alias("distinct_skus"),
            F.sum("stock_units").alias("total_units"),
            value_of("stock_units", "price_inr")
            .total()
            .rupees()
            .alias("inventory_value_inr"),
        )
    )
    return top_n(
        by_manufacturer, limit, F.desc("inventory_value_inr"), "manufacturer_name"
    )


def discontinued_in_stock(
    inventory: DataFrame, medicines: DataFrame, limit: int | None = 30
) -> DataFrame:
    """Return the most valuable inventory rows of discontinued medicines. Null prices count as 0."""
    dead_stock = (
        inventory.where(F.col("stock_quantity") > 0)
        .join(medicines.where("is_discontinued"), "medicine_id")
        .withColumn("deadstock_value_inr", zero_if_null(stock_value().rupees()))
    )
    return top_n(
        dead_stock, limit, F.desc("deadstock_value_inr"), "medicine_id", "inventory_id"
    ).select(
        "name",
        "manufacturer_name",
        "warehouse_location",
        "stock_quantity",
        "deadstock_value_inr",
    )


def stock_valuation(inventory: DataFrame, medicines: DataFrame) -> DataFrame:
    """Return each inventory row with its value at list price."""
    return inventory.join(medicines, "medicine_id").select(
        "inventory_id",
        "warehouse_location",
        "name",
        "manufacturer_name",
        "stock_quantity",
        "expiry_date",
        stock_value().rupees().alias("stock_value_inr"),
    )


def warehouse_stock_health(
    inventory: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    horizon_days: int = clock.EXPIRY_HORIZON_DAYS,
) -> DataFrame:
    """Summarize low, expired, expiring and dead stock per warehouse. Categories may overlap."""
    is_discontinued = F.col("is_discontinued")
    needs_reorder = is_low() & ~is_discontinued
    is_at_risk = expires_within(as_of, horizon_days) & is_overstocked()
    return (
        inventory.join(medicines, "medicine_id")
        .groupBy("warehouse_location")
        .agg(
            F.count("*").alias("stock_rows"),
            stock_value().total().rupees().alias("stock_value_inr"),
            F.count_if(needs_reorder).alias("low_rows"),
            sum_if(needs_reorder, units_short()).alias("units_short"),
            stock_value()
            .where(~is_usable(as_of))
            .total()
            .rupees()
            .alias("expired_value_inr"),
            stock_value().where(is_at_risk).total().rupees().alias("value_at_risk_inr"),
            stock_value()
            .where(is_discontinued)
            .total()
            .rupees()
            .alias("deadstock_value_inr"),
        )
    )


def idle_stock(
    inventory: DataFrame,
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    days: int = clock.RECENT_DAYS,
) -> DataFrame:
    """Return in-stock medicines that have never sold or have no sales in the last `days` days."""
    last_sales = sales.groupBy("medicine_id").agg(
        F.max("sale_date").alias("last_sale_date")
    )
    last_sale_date = F.col("last_sale_date")
    return (
        stock_units(inventory)
        .where(F.col("stock_units") > 0)
        .join(last_sales, "medicine_id", "left")
        .where(last_sale_date.isNull() | (last_sale_date < clock.days_ago(as_of, days)))
        .join(medicines, "medicine_id")
        .select(
            "medicine_id",
            "name",
            "stock_units",
            last_sale_date,
            F.datediff(F.lit(clock.today(as_of)), last_sale_date)
            .cast("long")
            .alias("days_idle"),
            value_of("stock_units", "price_inr").rupees().alias("stock_value_inr"),
        )
    )
