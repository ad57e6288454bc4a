"""Entry points that run the stock analyses on the tables in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.sources.dataset import Dataset
from rxshelf.stock import counts, expiry, levels, rebalancing, turnover, value


def low_stock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 inventory rows of active medicines furthest below their reorder level."""
    data = Dataset(spark, data_dir)
    return levels.low_stock_alert(data.inventory, data.medicines)


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's low-stock periods and their durations, based on stock counts."""
    data = Dataset(spark, data_dir)
    return levels.low_stock_spells(data.read("stock_feed"), data.medicines)


def inventory_value_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 manufacturers by inventory value."""
    data = Dataset(spark, data_dir)
    return value.inventory_value_by_manufacturer(data.inventory, data.medicines)


def discontinued_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most valuable inventory rows of discontinued medicines, for clearance."""
    data = Dataset(spark, data_dir)
    return value.discontinued_in_stock(data.inventory, data.medicines)


def warehouse_stock_health(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize low, expired, expiring and dead stock per warehouse."""
    data = Dataset(spark, data_dir)
    return value.warehouse_stock_health(data.inventory, data.medicines, as_of)


def idle_stock(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return in-stock medicines with no sales in the last 90 days, and their stock value."""
    data = Dataset(spark, data_dir)
    return value.idle_stock(data.inventory, data.sales, data.medicines, as_of)


def expiring_soon(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 100 inventory rows expiring soonest within 90 days."""
    data = Dataset(spark, data_dir)
    return expiry.expiring_soon(data.inventory, data.medicines, as_of)


def overstock_near_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 50 overstocked rows expiring within 90 days, by value at risk."""
    data = Dataset(spark, data_dir)
    return expiry.overstock_near_expiry(data.inventory, data.medicines, as_of)


def expiry_risk_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count inventory rows per warehouse and expiry bucket."""
    return expiry.expiry_risk_counts(Dataset(spark, data_dir).inventory, as_of)


def expiry_risk_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the expiry heat map, with one row per warehouse and one column per bucket."""
    return expiry.expiry_risk_matrix(Dataset(spark, data_dir).inventory, as_of)


def expired_stock_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate expired stock by warehouse and manufacturer, for write-offs and returns."""
    data = Dataset(spark, data_dir)
    return expiry.expired_stock_rollup(data.inventory, data.medicines, as_of)


def expiry_waste_projection(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Project the units expiring unsold per inventory row, assuming first-expired, first-out."""
    data = Dataset(spark, data_dir)
    return expiry.expiry_waste_projection(
        data.inventory, data.sales, data.medicines, as_of
    )


def stock_transfers(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Plan transfers of surplus stock to warehouses with a shortage of the same medicine."""
    data = Dataset(spark, data_dir)
    return rebalancing.stock_transfers(data.inventory, data.medicines, as_of)


def substitutes_for_low_stock(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find each low-stock row's cheapest substitute with the same composition and warehouse."""
    data = Dataset(spark, data_dir)
    return rebalancing.substitutes_for_low_stock(data.inventory, data.medicines, as_of)


def stock_ageing(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate stock quantity and value by warehouse and time since the last restock."""
    data = Dataset(spark, data_dir)
    return turnover.stock_ageing(data.inventory, data.medicines, as_of)


def inventory_turnover(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute annual inventory turnover and margin return per manufacturer."""
    return turnover.inventory_turnover(Dataset(spark, data_dir).tables(), as_of)


def daily_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each warehouse's daily closing stock from the snapshot and stock counts."""
    data = Dataset(spark, data_dir)
    return counts.daily_stock_position(
        data.read("stock_feed"), data.inventory, data.medicines
    )


def stock_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reconcile stock counts against sales to find unexplained decreases per medicine."""
    data = Dataset(spark, data_dir)
    feeds = data.read("stock_feed"), data.read("sales_feed")
    return counts.stock_reconciliation(*feeds, data.inventory, data.medicines, as_of)


def cycle_count_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Schedule each inventory row's next count, prioritizing high-revenue and low-stock rows."""
    data = Dataset(spark, data_dir)
    stock_feed = data.read("stock_feed")
    return counts.cycle_count_plan(
        stock_feed, data.inventory, data.sales, data.medicines, as_of
    )
