"""Reports on expired and near-expiry stock.

Days to expiry are measured from `as_of` to midnight at the start of the expiry date. Filters and
buckets use fractional days; only the `days_to_expiry` output column is truncated.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.clock import EXPIRY_HORIZON_DAYS, HISTORY_DAYS, today
from rxshelf.demand.totals import units_sold
from rxshelf.functions import shelf
from rxshelf.functions.amounts import zero_if_null, quotient, sum_if
from rxshelf.functions.money import value_of
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import OrderedGroups, in_order, running_min, total
from rxshelf.operators.selection import top_n, top_n_joined
from rxshelf.stock.value import stock_value

# Aggregation levels of the expired stock rollup, indexed by grouping ID.
_ROLLUP_LEVELS = ["both", "warehouse", "manufacturer", "total"]


def expiring_soon(
    inventory: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    horizon_days: int = EXPIRY_HORIZON_DAYS,
    limit: int | None = 100,
) -> DataFrame:
    """Return the inventory rows expiring soonest within the horizon, including zero-stock rows."""
    stock = inventory.drop("reorder_level", "last_restocked_date")
    expiring = stock.where(shelf.expires_within(as_of, horizon_days))
    sort_cols = ["expiry_date", "medicine_id", "inventory_id"]
    days_to_expiry = shelf.days_until("expiry_date", as_of)
    medicine_names = medicines.select("medicine_id", "name")
    return top_n_joined(
        expiring, medicine_names, "medicine_id", limit, *sort_cols
    ).select(
        "name",
        "warehouse_location",
        "stock_quantity",
        "expiry_date",
        days_to_expiry.cast("long").alias("days_to_expiry"),
        shelf.expiry_bucket(days_to_expiry, horizon_days).alias("bucket"),
    )


def overstock_near_expiry(
    inventory: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    horizon_days: int = EXPIRY_HORIZON_DAYS,
    factor: float = 2,
    limit: int | None = 50,
) -> DataFrame:
    """Return the top priced, overstocked rows expiring within the horizon, by value at risk."""
    at_risk = (
        inventory.where(
            shelf.expires_within(as_of, horizon_days) & shelf.is_overstocked(factor)
        )
        .join(medicines.where(F.col("price_inr").isNotNull()), "medicine_id")
        .withColumn("value_at_risk_inr", stock_value().rupees())
    )
    return top_n(
        at_risk, limit, F.desc("value_at_risk_inr"), "medicine_id", "inventory_id"
    ).select(
        "name",
        "warehouse_location",
        "stock_quantity",
        "reorder_level",
        "expiry_date",
        shelf.days_until("expiry_date", as_of).cast("long").alias("days_to_expiry"),
        "value_at_risk_inr",
    )


def expiry_risk_counts(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Count inventory rows per warehouse and expiry bucket, omitting empty buckets."""
    bucket = shelf.risk_bucket(shelf.days_until("expiry_date", as_of)).alias("bucket")
    counts = inventory.groupBy("warehouse_location", bucket).agg(
        F.count("*").alias("n_skus")
    )
    return counts.orderBy("warehouse_location", "bucket")


def expiry_risk_matrix(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Pivot each warehouse's expiry risk counts to one column per bucket, filling nulls with 0."""
    by_warehouse = expiry_risk_counts(inventory, as_of).groupBy("warehouse_location")
    matrix = by_warehouse.pivot("bucket", list(shelf.RISK_BUCKETS)).sum("n_skus")
    return matrix.fillna(0).orderBy("warehouse_location")


def expired_stock_rollup(
    inventory: DataFrame, medicines: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate expired stock by warehouse and manufacturer, with subtotals and a grand total."""
    expired = inventory.where((F.col("stock_quantity") > 0) & ~shelf.is_usable(as_of))
    rollup = (
        expired.join(medicines, "medicine_id")
        .cube("warehouse_location", "manufacturer_name")
        .agg(
            F.lit(_ROLLUP_LEVELS)[F.grouping_id()].alias("grouped_by"),
            F.count_distinct("medicine_id").alias("distinct_skus"),
            F.sum("stock_quantity").alias("expired_units"),
            sum_if(F.col("price_inr").isNull(), "stock_quantity").alias(
                "unpriced_units"
            ),
            stock_value().total().rupees().alias("expired_value_inr"),
        )
    )
    return rollup.select("grouped_by", *rollup.drop("grouped_by").columns)


def with_fefo_projected_sales(lots: OrderedGroups) -> DataFrame:
    """Add `projected_sold` to each medicine's lots, assuming first-expired, first-out (FEFO).

    Each lot must have a `demand` column with the cumulative demand until its expiry. Cumulative
    sales through a lot are min(prior sales + lot stock, demand). This recurrence reduces to
    cumulative stock minus the largest excess of cumulative stock over demand so far, so two running
    aggregates replace a loop over each medicine's rows.
    """
    demand_gap = F.col("demand") - F.col("_ahead") - F.col("stock_quantity")
    with_gaps = (
        lots.before(_ahead=total("stock_quantity"))
        .before(_deepest=running_min(demand_gap))
        .rows
    )
    unsold_units = F.greatest(F.least("_deepest", F.lit(0)) - demand_gap, F.lit(0))
    projected_sold = F.col("stock_quantity") - unsold_units
    return with_gaps.withColumn("projected_sold", projected_sold).drop(
        "_ahead", "_deepest"
    )


def expiry_waste_projection(
    inventory: DataFrame,
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Project expiry waste for each unexpired inventory row at its medicine's average sales rate."""
    medicine_sales = medicines.join(units_sold(sales), "medicine_id", "left")
    usable_stock = inventory.where(
        (F.col("stock_quantity") > 0) & shelf.is_usable(as_of)
    )
    days_to_expiry = F.datediff("expiry_date", F.lit(today(as_of)))
    lots = lookup_join(usable_stock, medicine_sales, "medicine_id").select(
        "inventory_id",
        "medicine_id",
        "expiry_date",
        "stock_quantity",
        "price_inr",
        quotient(zero_if_null("quantity_sold") * days_to_expiry, history_days).alias(
            "demand"
        ),
    )
    waste = F.col("stock_quantity") - F.col("projected_sold")
    ordered_lots = in_order(lots, ["medicine_id"], ["expiry_date", "inventory_id"])
    return with_fefo_projected_sales(ordered_lots).select(
        "inventory_id",
        "medicine_id",
        "expiry_date",
        "projected_sold",
        waste.alias("projected_waste"),
        value_of(waste, "price_inr").rupees().alias("waste_value_inr"),
    )
