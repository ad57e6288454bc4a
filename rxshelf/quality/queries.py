"""Entry points that run the data quality checks on the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from rxshelf.quality import audits, constraints
from rxshelf.sources.dataset import Dataset


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every constraint on the four tables. All are zero for a valid store."""
    return constraints.validate(Dataset(spark, data_dir).tables())


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming sales, stock counts and quotes that would violate each constraint."""
    dataset = Dataset(spark, data_dir)
    feeds = map(dataset.read, ("sales_feed", "stock_feed", "offer_feed"))
    return constraints.constraint_report(*feeds, dataset.medicines, dataset.sales)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct medicines in each of the four tables."""
    return audits.table_row_counts(Dataset(spark, data_dir).tables())


def season_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose season does not match their date."""
    return audits.season_drift_audit(Dataset(spark, data_dir).sales)


def repeated_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (medicine, warehouse) and (medicine, supplier) pairs."""
    dataset = Dataset(spark, data_dir)
    return audits.repeated_pair_audit(dataset.inventory, dataset.suppliers)
