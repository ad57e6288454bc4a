"""Read corpus tables and split documents into training and held-out sets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshelf.sources.dataset import Dataset


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `<corpus_dir>/<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, corpus_dir).path(table_name))


class Fold(NamedTuple):
    """One of `out_of` folds. Documents are assigned by the CRC-32 of their ID as a string."""

    number: int
    out_of: int

    def holds_out(self) -> Column:
        """Check whether a row's `doc_id` belongs to this fold. False for null IDs."""
        fold_index = (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.out_of
        )
        return fold_index.eqNullSafe(self.number).alias("held_out")


# The fold that each model excludes from training and reserves for evaluation.
TOXICITY_FOLD = Fold(0, 5)
LANGUAGE_FOLD = Fold(2, 4)
SCORING_FOLD = Fold(2, 7)
