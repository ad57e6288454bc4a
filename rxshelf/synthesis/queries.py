"""Sampling and synthetic data queries over the full catalog in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.sources.dataset import Dataset
from rxshelf.synthesis import generators


def sample_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 medicines, drawn without replacement."""
    medicines = Dataset(spark, data_dir).medicines.select("medicine_id", "name")
    return generators.sample_skus(medicines).select(
        "medicine_id", "sample_rank", "name"
    )


def generate_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Generate a synthetic inventory row for every medicine."""
    return generators.generate_inventory(Dataset(spark, data_dir).medicines, as_of)


def generate_sales(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Generate a year of synthetic sales for every medicine."""
    return generators.generate_sales(
        Dataset(spark, data_dir).medicines, as_of, n_active=None
    )


def generate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three synthetic supplier offers for every medicine."""
    return generators.generate_suppliers(
        Dataset(spark, data_dir).medicines, n_active=None
    )
