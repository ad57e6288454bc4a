"""Low-stock alerts and the duration of low-stock periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.dates import hours_between
from rxshelf.functions.shelf import is_low, units_short
from rxshelf.operators.ordered import running_max, in_order, total
from rxshelf.operators.selection import top_n_joined
from rxshelf.quality.feeds import valid_counts


def active_low_stock(inventory: DataFrame, medicines: DataFrame) -> DataFrame:
    """Return low-stock rows for active medicines, with catalog columns and `units_short`."""
    return _filter_low_stock(inventory).join(
        medicines.where(~F.col("is_discontinued")), "medicine_id"
    )


def low_stock_alert(
    inventory: DataFrame, medicines: DataFrame, limit: int | None = 50
) -> DataFrame:
    """Return the inventory rows of active medicines that are furthest below their reorder level."""
    active_medicines = medicines.where(~F.col("is_discontinued"))
    active_medicines = active_medicines.select(
        "medicine_id", "name", "manufacturer_name"
    )
    sort_cols = [F.desc("units_short"), "medicine_id", "inventory_id"]
    low_stock = _filter_low_stock(inventory).drop("last_restocked_date", "expiry_date")
    return top_n_joined(
        low_stock, active_medicines, "medicine_id", limit, *sort_cols
    ).select(
        "medicine_id",
        "name",
        "manufacturer_name",
        "warehouse_location",
        "stock_quantity",
        "reorder_level",
        "units_short",
    )


def low_stock_spells(stock_feed: DataFrame, medicines: DataFrame) -> DataFrame:
    """Group each inventory row's consecutive low counts into periods, with their recovery times."""
    counts = valid_counts(stock_feed, medicines).select(
        "inventory_id",
        "counted_at",
        "message_id",
        "stock_quantity",
        is_low().alias("low"),
    )
    sort_cols = ["counted_at", "message_id"]
    currently_low = F.col("low")
    previously_low = F.coalesce("previous.low", F.lit(False))
    period_start_flag = (currently_low & ~previously_low).cast("long")
    # The filter keeps the low counts and the recovery count that ends each period.
    period_counts = (
        in_order(counts.distinct(), ["inventory_id"], sort_cols)
        .before(previous=running_max(F.struct(*sort_cols, currently_low)))
        .where(currently_low | previously_low)
        .before(earlier_spells=total(period_start_flag))
    )
    period_number = (F.col("earlier_spells") + period_start_flag).alias("spell_no")
    started_at = F.min("counted_at")
    recovered_at = F.max(F.when(~currently_low, F.col("counted_at")))
    return period_counts.rows.groupBy("inventory_id", period_number).agg(
        started_at.alias("started_at"),
        recovered_at.alias("recovered_at"),
        hours_between(started_at, recovered_at).alias("low_hours"),
        F.count_if(currently_low).alias("low_counts"),
        F.min(F.when(currently_low, F.col("stock_quantity"))).alias("lowest_stock"),
    )


def _filter_low_stock(inventory: DataFrame) -> DataFrame:
    return inventory.where(is_low()).withColumn("units_short", units_short())
