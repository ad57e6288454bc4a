"""Stock versus demand at warehouse level. A shelf is a (medicine, warehouse) pair.

A medicine can have ample total stock while the warehouse that sells it has none. These reports take
`served_sales` and pre-aggregate per shelf to avoid skew: even the best seller has only one row per
warehouse when it is joined or sorted.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.clock import EXPIRY_HORIZON_DAYS, HISTORY_DAYS, today
from rxshelf.demand.totals import units_sold
from rxshelf.functions.amounts import zero_if_null, quotient, sum_if
from rxshelf.functions.dates import month_key, month_start
from rxshelf.functions.money import value_of
from rxshelf.functions.shelf import expires_within, is_usable
from rxshelf.operators.selection import sum_by, union_all
from rxshelf.procurement.offers import fastest_lead_time
from rxshelf.scratch import materialize

SHELF_KEYS = ["medicine_id", "warehouse_location"]


def served_sales(sales: DataFrame, sale_warehouses: DataFrame) -> DataFrame:
    """Every sale with the `warehouse_location` that served it, null if none is recorded.

    Both tables have one row per transaction, so the join has no hot key. It does shuffle the log:
    to run several reports, store its result once.
    """
    return sales.join(sale_warehouses, "transaction_id", "left")


def warehouse_monthly_sales(
    sales: DataFrame, medicines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each warehouse's monthly sales at list price and its share of the month's units.

    `unstocked_units` counts units sold of medicines with no current inventory row in the warehouse.
    Sales without a warehouse get their own row, so monthly totals reconcile with the sales log.
    """
    per_shelf = sales.groupBy(*SHELF_KEYS, month_start("sale_date").alias("month")).agg(
        F.sum("quantity_sold").alias("units"), F.count("*").alias("transactions")
    )
    stocked = inventory.select(*SHELF_KEYS, F.lit(True).alias("is_stocked")).distinct()
    is_unstocked = F.isnull("is_stocked") & F.isnotnull("warehouse_location")
    totals = (
        per_shelf.join(stocked, SHELF_KEYS, "left")
        .join(medicines, "medicine_id", "left")
        .groupBy(month_key("month").alias("month"), "warehouse_location")
        .agg(
            F.sum("units").alias("units_sold"),
            F.sum("transactions").alias("transactions"),
            value_of("units", "price_inr").total().rupees().alias("revenue_inr"),
            sum_if(is_unstocked, "units").alias("unstocked_units"),
        )
    )
    monthly_units = F.sum("units_sold").over(Window.partitionBy("month"))
    return totals.withColumn("share_of_month", F.col("units_sold") / monthly_units)


def warehouse_cover(
    sales: DataFrame,
    inventory: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return days of cover for each shelf with sales, from its unexpired stock and sales rate.

    `units_short` is the unmet demand during the shortest lead time, and `spare_elsewhere` is the
    other warehouses' surplus over their own lead-time demand. Both are null for a medicine without
    an offer. Sales without a warehouse are excluded.
    """
    shelves = _aggregate_by_warehouse_medicine(
        sales, inventory, usable_units=sum_if(is_usable(as_of), "stock_quantity")
    )
    sold = F.col("quantity_sold")
    usable = F.col("usable_units")
    balance = usable - quotient(
        sold * F.col("lead_time_days") + history_days - 1, history_days
    )
    surplus = balance - F.least(balance, F.lit(0))
    total_surplus = F.sum(surplus).over(Window.partitionBy("medicine_id"))
    stock_cover = shelves.join(
        fastest_lead_time(suppliers), "medicine_id", "left"
    ).select(
        *SHELF_KEYS,
        (sold / history_days).alias("avg_daily_sales"),
        usable,
        F.try_divide(usable * history_days, sold).alias("cover_days"),
        "lead_time_days",
        (surplus - balance).alias("units_short"),
        (total_surplus - surplus).alias("spare_elsewhere"),
    )
    return stock_cover.where(F.col("avg_daily_sales") > 0)


def reorder_level_split(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reallocate each selling medicine's reorder levels across warehouses in proportion to sales.

    The `suggested_level` values sum to the stored total, and each differs from its exact share by
    less than one unit, because running totals are rounded down in warehouse name order.
    Sales without a warehouse are excluded.
    """
    shelves = _aggregate_by_warehouse_medicine(
        sales, inventory, stored_level=F.sum("reorder_level")
    )
    medicine_window = Window.partitionBy("medicine_id")
    with_totals = shelves.withColumns(
        {
            "all_sold": F.sum("quantity_sold").over(medicine_window),
            "all_levels": F.sum("stored_level")
            .over(medicine_window)
            .cast("decimal(19, 0)"),
            "sold_through": F.sum("quantity_sold").over(
                medicine_window.orderBy("warehouse_location")
            ),
        }
    ).where(F.col("all_sold") > 0)

    def prorate_level(units: Column) -> Column:
        return quotient(F.col("all_levels") * units, F.col("all_sold"))

    sold = F.col("quantity_sold")
    cumulative_sold = F.col("sold_through")
    return with_totals.select(
        *SHELF_KEYS,
        sold.alias("units_sold"),
        (sold / F.col("all_sold")).alias("demand_share"),
        "stored_level",
        (prorate_level(cumulative_sold) - prorate_level(cumulative_sold - sold)).alias(
            "suggested_level"
        ),
    )


def avoidable_expiry_waste(
    sales: DataFrame,
    inventory: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    horizon_days: int = EXPIRY_HORIZON_DAYS,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return medicines with stock that will expire unsold but would sell in another warehouse.

    For stock expiring within the horizon, `local_waste` is the unsold quantity if each warehouse
    sells its own stock first-expired, first-out, and `pooled_waste` is the unsold quantity if stock
    is pooled. The difference is an upper bound on savings from transfers, before freight. Sales
    without a warehouse are excluded.
    """
    demand = materialize(_shelf_sales(sales))
    lots = inventory.where(expires_within(as_of, horizon_days))
    lots = sum_by(
        lots.select(*SHELF_KEYS, "expiry_date", "stock_quantity"),
        *SHELF_KEYS,
        "expiry_date",
    )
    pooled_lots = sum_by(lots.drop("warehouse_location"), "medicine_id", "expiry_date")
    days_to_expiry = F.datediff("expiry_date", F.lit(today(as_of)))
    sellable = quotient(zero_if_null("quantity_sold") * days_to_expiry, history_days)

    def compute_waste(
        stock: DataFrame, sales_totals: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        # Total waste is the maximum excess of cumulative expiring stock over cumulative demand.
        expiring = F.sum("stock_quantity").over(
            Window.partitionBy(*keys).orderBy("expiry_date")
        )
        excess = stock.join(sales_totals, keys, "left").withColumn(
            "lead", expiring - sellable
        )
        waste = excess.groupBy(*keys).agg(
            F.greatest(F.max("lead"), F.lit(0)).alias(output_col)
        )
        return sum_by(waste.select("medicine_id", output_col), "medicine_id")

    avoidable = F.col("local_waste") - F.col("pooled_waste")
    return (
        compute_waste(lots, demand, SHELF_KEYS, "local_waste")
        .join(
            compute_waste(
                pooled_lots, units_sold(demand), SHELF_KEYS[:1], "pooled_waste"
            ),
            "medicine_id",
        )
        .where(avoidable > 0)
        .join(medicines, "medicine_id")
        .select(
            "medicine_id",
            "name",
            "local_waste",
            "pooled_waste",
            avoidable.alias("avoidable_units"),
            value_of(avoidable, "price_inr").rupees().alias("avoidable_value_inr"),
        )
    )


def _shelf_sales(sales: DataFrame) -> DataFrame:
    return units_sold(
        sales.where(F.isnotnull("warehouse_location")), "warehouse_location"
    )


def _aggregate_by_warehouse_medicine(
    sales: DataFrame, inventory: DataFrame, **stock_aggs: Column
) -> DataFrame:
    """Return `quantity_sold` and `stock_aggs` per shelf with sales or stock rows, 0 if missing."""
    stock_totals = inventory.groupBy(*SHELF_KEYS).agg(
        *(expr.alias(name) for name, expr in stock_aggs.items())
    )
    return sum_by(union_all([_shelf_sales(sales), stock_totals]), *SHELF_KEYS).fillna(0)
