"""Read and write reports as standard CSV that round-trips unchanged.

Spark's defaults trim whitespace, escape quotes with backslashes and use scientific notation (2.7E7).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxshelf.scratch import scratch_dir
from rxshelf.sources import files
from rxshelf.sources.editions import get_current_version, new_edition

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# At least one decimal place, plus enough optional digits to represent the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339

_PARTITION_COLUMN = "for"
_FOLDER_PREFIX_LENGTH = 60


def write_report_csv(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a bounded report to a single ordered file, `<out_dir>/<name>.csv`, and read it back.

    Part files are staged in the shared scratch space first, so a report that fails to compute
    leaves the existing file unchanged.
    """
    spark = df.sparkSession
    staging_dir = scratch_dir(spark, "report")
    _format_doubles(df).write.options(**_CSV_OPTIONS, emptyValue="").csv(staging_dir)
    files.concat_part_files(
        spark, staging_dir, f"{out_dir}/{name}.csv", head=",".join(df.columns) + "\n"
    )
    return read_report_csv(spark, out_dir, name, df.schema)


def read_report_csv(
    spark: SparkSession, out_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a single-file report with the given schema. Empty fields are read as null."""
    return _read_csv(
        spark, files.require(spark, f"{out_dir}/{name}.csv", f"report {name}"), schema
    )


def write_csv_parts(df: DataFrame, export_dir: str) -> DataFrame:
    """Write a report of any size as a new export version, and read it back.

    Each task writes its own part file with a header. Part numbers follow the report's row order.
    """
    with new_edition(df.sparkSession, export_dir, df.schema) as path:
        _format_doubles(df).write.options(**_CSV_OPTIONS, emptyValue="").csv(
            path, header=True
        )
    return read_csv_parts(df.sparkSession, export_dir)


def read_csv_parts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current version of a `write_csv_parts` export, preserving row order."""
    df = _read_csv(spark, *get_current_version(spark, export_dir))
    file_name = F.col("_metadata.file_name")
    part_number = F.regexp_extract(file_name, "^part-([0-9]+)", 1).cast("long")
    indexed_df = df.withColumn(
        "_place", F.struct(part_number, file_name, F.monotonically_increasing_id())
    )
    return indexed_df.orderBy("_place").drop("_place")


def write_partitioned_csv(df: DataFrame, export_dir: str, per: str) -> DataFrame:
    """Write a new version of a large export, partitioned by the `per` column, and read it back.

    The files retain that column, so each one is self-contained and can be shared on its own.
    """
    output_df = _format_doubles(df).withColumn(_PARTITION_COLUMN, _folder_name(per))
    writer = output_df.write.partitionBy(_PARTITION_COLUMN).options(
        **_CSV_OPTIONS, emptyValue=""
    )
    with new_edition(df.sparkSession, export_dir, df.schema) as path:
        writer.csv(path, header=True)
    return read_partitioned_csv(df.sparkSession, export_dir)


def read_partitioned_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current version of a `write_partitioned_csv` export."""
    return _read_csv(spark, *get_current_version(spark, export_dir))


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, header=True, recursiveFileLookup=True)


def _folder_name(column: str) -> Column:
    """Encode a value as an ASCII prefix plus a hash, as the C locale only allows ASCII paths."""
    escaped = F.translate(F.url_encode(column), "%", "~")
    return F.concat_ws(
        "-", escaped.substr(1, _FOLDER_PREFIX_LENGTH), F.md5(column).substr(1, 16)
    )


def _format_doubles(df: DataFrame) -> DataFrame:
    """Format double columns as strings without scientific notation."""
    number_format = F.lit(_PLAIN_NUMBER_FORMAT)
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {
            name: F.call_function("format_number", F.col(name), number_format)
            for name in double_cols
        }
    )
