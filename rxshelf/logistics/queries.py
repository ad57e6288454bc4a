"""Entry points that run the logistics analyses on the tables in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.logistics import freight, shelves
from rxshelf.sources.dataset import Dataset
from rxshelf.stock.rebalancing import stock_transfers


def warehouse_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units, revenue and share of sales for each warehouse."""
    data = Dataset(spark, data_dir)
    return shelves.warehouse_monthly_sales(
        _load_served_sales(data), data.medicines, data.inventory
    )


def warehouse_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return days of cover per medicine and selling warehouse, with the surplus held elsewhere."""
    data = Dataset(spark, data_dir)
    return shelves.warehouse_cover(
        _load_served_sales(data), data.inventory, data.suppliers, as_of
    )


def reorder_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each medicine's total reorder level across warehouses in proportion to sales."""
    data = Dataset(spark, data_dir)
    return shelves.reorder_level_split(_load_served_sales(data), data.inventory)


def avoidable_expiry_waste(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return stock that will expire unsold within 90 days but would sell in another warehouse."""
    data = Dataset(spark, data_dir)
    return shelves.avoidable_expiry_waste(
        _load_served_sales(data), data.inventory, data.medicines, as_of
    )


def freight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and one-stop warehouse paths that are Pareto-optimal in cost and time."""
    return freight.freight_routes(Dataset(spark, data_dir).read("freight_rates"))


def transfer_or_buy(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each planned stock transfer with its freight cost and a transfer-or-buy decision."""
    data = Dataset(spark, data_dir)
    transfers = stock_transfers(data.inventory, data.medicines, as_of)
    return freight.transfer_or_buy(
        transfers, freight_routes(spark, data_dir), data.suppliers
    )


def _load_served_sales(data: Dataset) -> DataFrame:
    return shelves.served_sales(data.sales, data.read("sale_warehouses"))
