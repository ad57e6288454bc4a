"""Catalog queries over the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from rxshelf.catalog import (
    cleaning,
    comparison,
    duplicates,
    firms,
    prices,
    repricing,
    search,
)
from rxshelf.sources.catalog_csv import split_fields
from rxshelf.sources.dataset import Dataset
from rxshelf.stock.value import inventory_value_by_manufacturer


def clean_catalog_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog feed into typed columns, marking unparseable prices and flags."""
    return cleaning.clean_catalog_fields(Dataset(spark, data_dir).read("catalog_feed"))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog export lines that fail validation, to be corrected at the source."""
    result = cleaning.validate_catalog(
        split_fields(Dataset(spark, data_dir).read("catalog_lines"))
    )
    return result.rejects.select("line_id", "reason", "csv_line")


def catalog_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medicines that loading the catalog export would add, change or remove."""
    data = Dataset(spark, data_dir)
    result = cleaning.validate_catalog(split_fields(data.read("catalog_lines")))
    return comparison.catalog_reload_diff(
        data.medicines, result.medicines, data.inventory
    )


def catalog_search_sql(
    spark: SparkSession, data_dir: str, name: str = "forte", manufacturer: str = "labs"
) -> DataFrame:
    """Search the SQL views by name and manufacturer, including stock, sales and offer totals."""
    return search.search_catalog(Dataset(spark, data_dir).tables(), name, manufacturer)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit price outliers among comparable products, as they distort stock valuation."""
    return prices.unit_price_outliers(Dataset(spark, data_dir).medicines)


def list_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list price's validity interval, for point-in-time valuation of past events."""
    data = Dataset(spark, data_dir)
    return repricing.list_price_history(data.medicines, data.read("catalog_feed"))


def stock_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how merging the catalog feed would change each warehouse's stock value."""
    data = Dataset(spark, data_dir)
    return repricing.stock_revaluation(
        data.inventory, data.medicines, data.read("catalog_feed")
    )


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate catalog listings of the same product."""
    return duplicates.duplicate_listing_groups(Dataset(spark, data_dir).medicines)


def merged_listing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock and sales per duplicate group, flagging shortages covered by a duplicate."""
    data = Dataset(spark, data_dir)
    return duplicates.merged_listing_totals(data.medicines, data.inventory, data.sales)


def supplier_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supplier name variant to its canonical name, so no supplier is counted twice."""
    return firms.supplier_name_resolution(Dataset(spark, data_dir).suppliers)


def manufacturer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manufacturer name variant to its canonical name."""
    return firms.manufacturer_name_resolution(Dataset(spark, data_dir).medicines)


def inventory_value_by_resolved_manufacturer(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the stock value of every manufacturer, grouped by canonical name."""
    data = Dataset(spark, data_dir)
    medicines = firms.with_canonical_names(data.medicines, "manufacturer_name")
    return inventory_value_by_manufacturer(data.inventory, medicines, limit=None)
