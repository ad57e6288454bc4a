"""Audits of stored rows for data quality issues that the constraints do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import zero_if_null
from rxshelf.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from rxshelf.functions.dates import season_of
from rxshelf.operators.selection import union_with_labels, sum_by
from rxshelf.schemas import Tables, get_primary_key


def count_rows(tables: dict[str, DataFrame], output_col: str) -> DataFrame:
    """Count rows per `table_name` into `output_col`, without reading any table columns."""
    labeled = union_with_labels(
        {name: df.select() for name, df in tables.items()}, "table_name"
    )
    return sum_by(labeled, "table_name").withColumnRenamed("row_count", output_col)


def table_row_counts(tables: Tables) -> DataFrame:
    """Return each table's `row_count` and number of distinct medicines."""
    ids_by_table = {
        name: df.select("medicine_id") for name, df in tables.by_name().items()
    }
    buckets = union_with_labels(ids_by_table, "table_name").groupBy(
        "table_name", bitmap_bucket("medicine_id").alias("word")
    )
    bucket_counts = buckets.agg(
        F.sum("row_count").alias("row_count"),
        zero_if_null(count_distinct_in_bucket("medicine_id")).alias("medicine_count"),
    )
    return sum_by(bucket_counts.drop("word"), "table_name")


def season_drift_audit(sales: DataFrame) -> DataFrame:
    """Find sales whose stored season, which seasonal reports rely on, does not match their date."""
    sales_with_seasons = sales.select(
        "transaction_id",
        "medicine_id",
        "sale_date",
        "quantity_sold",
        F.col("season").alias("stored_season"),
        season_of("sale_date").alias("date_season"),
    )
    return sales_with_seasons.where(F.col("stored_season") != F.col("date_season"))


def repeated_pair_audit(inventory: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Find duplicate (medicine, warehouse) and (medicine, supplier) pairs.

    `versions` is 1 when the rows are identical apart from their primary key.
    """
    return _find_duplicate_pairs(
        "inventory", inventory, "warehouse_location"
    ).unionByName(_find_duplicate_pairs("suppliers", suppliers, "supplier_name"))


def _find_duplicate_pairs(
    table_name: str, df: DataFrame, counterpart_col: str
) -> DataFrame:
    key = get_primary_key(table_name)
    versions = df.groupBy(df.drop(key).columns).agg(
        F.count("*").alias("row_count"),
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
    )
    pair_counts = versions.groupBy(
        "medicine_id", F.col(counterpart_col).alias("counterpart")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    return pair_counts.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), "*"
    )
