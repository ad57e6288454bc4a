"""Parser for the catalog export: UTF-8 CSV with one record per line.

Spark's CSV reader silently repairs or ignores malformed quoting. This module validates each line
against the CSV grammar instead, so malformed lines can be reported verbatim.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshelf.scratch import scratch_dir
from rxshelf.sources import files

# The export's header columns. The header line may be repeated anywhere in a file.
CSV_COLUMNS = (
    "id",
    "name",
    "price(₹)",
    "Is_discontinued",
    "manufacturer_name",
    "type",
    "pack_size_label",
    "short_composition1",
    "short_composition2",
)
CSV_HEADER = ",".join(CSV_COLUMNS)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob, add `source_file`, and parse with `split_fields`."""
    lines_df = spark.read.schema("csv_line string").text(
        files.require(spark, path, "catalog CSV")
    )
    return split_fields(
        lines_df.select(F.col("_metadata.file_name").alias("source_file"), "csv_line")
    )


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each `csv_line` into nine raw string columns, skipping empty and header lines.

    `is_malformed` flags an unclosed or stray quote, or too many fields. Missing fields are null.
    """
    line = F.col("csv_line")
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), matches
    )
    records_df = lines_df.where(~line.isin("", CSV_HEADER)).withColumn(
        "_fields", fields
    )
    columns = {
        name: _unquote(F.get("_fields", index))
        for index, name in enumerate(CSV_COLUMNS)
    }
    columns["is_malformed"] = F.isnull("_fields") | (
        F.size("_fields") > len(CSV_COLUMNS)
    )
    return records_df.withColumns(columns).drop("_fields")


def unpack_lines(lines_df: DataFrame) -> str:
    """Write a table of archived export lines back to CSV files and return their directory."""
    out_dir = scratch_dir(lines_df.sparkSession, "catalog-csv")
    lines_df.select("csv_line").write.text(out_dir)
    return out_dir


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
