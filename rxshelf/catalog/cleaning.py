"""Parse and validate raw catalog text to build the typed `medicines` table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.text import null_if_missing, parse_flag, parse_price, spells
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.operators.selection import last_per_key
from rxshelf.quality.rules import filter_well_formed
from rxshelf.schemas import MEDICINES
from rxshelf.scratch import materialize
from rxshelf.sources.catalog_csv import CSV_COLUMNS

# Sort key for a medicine's changes; higher values are more recent.
CHANGE_ORDER = ["changed_at", "message_id"]

# Maps raw column names in the CSV export and change feed to catalog names, where they differ.
_RENAMES = {
    "id": "medicine_id",
    "price(₹)": "price_inr",
    "price": "price_inr",
    "Is_discontinued": "is_discontinued",
}

_ID = r"\A[0-9]{1,18}\z"


class CatalogValidationResult(NamedTuple):
    """A catalog export split into valid medicines and rejected lines."""

    medicines: DataFrame
    rejects: DataFrame


def clean_catalog(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `extra_columns` and the nine typed catalog columns. No rows are dropped."""
    return _standardize_column_names(raw).select(*extra_columns, *_typed_columns())


def clean_catalog_fields(catalog_feed: DataFrame) -> DataFrame:
    """Clean the change feed as `clean_catalog` does, marking unparseable prices and flags."""
    price = null_if_missing("price_inr")
    return _standardize_column_names(catalog_feed).select(
        "message_id",
        *_typed_columns(),
        (price.isNotNull() & parse_price(price).isNull()).alias("price_unreadable"),
        (~spells("is_discontinued", "TRUE", "FALSE")).alias("flag_defaulted"),
    )


def fill_catalog_defaults(medicines: DataFrame) -> DataFrame:
    """Default `is_discontinued` to false if the typed input lacks the column."""
    if "is_discontinued" in medicines.columns:
        return medicines
    return medicines.withColumn("is_discontinued", F.lit(False))


def get_latest_versions(catalog_feed: DataFrame) -> DataFrame:
    """Return the latest cleaned change per medicine, including the `CHANGE_ORDER` columns.

    Changes missing an id or a name are ignored.
    """
    changes = filter_well_formed(
        "medicines", clean_catalog(catalog_feed, *CHANGE_ORDER)
    )
    return last_per_key(changes, ["medicine_id"], CHANGE_ORDER)


def record_hash() -> Column:
    """Hash a full catalog record, so versions can be compared without shuffling text."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(*MEDICINES.names, *map(F.isnull, MEDICINES.names))


def validate_catalog(records: DataFrame) -> CatalogValidationResult:
    """Validate the output of `split_fields`, returning one row per medicine and the rejected lines.

    Records that are identical after cleaning are deduplicated. If an id has conflicting records,
    all are rejected, as there is no way to tell which is correct. Rejects keep the source line's
    columns and get the first matching `reason`: malformed, bad_id, missing_name, conflicting_id.
    """
    line_columns = records.drop("is_malformed", *CSV_COLUMNS).columns
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(~F.col("id").rlike(_ID), "bad_id")
        .when(null_if_missing("name").isNull(), "missing_name")
    )
    with_reason = records.withColumn("reason", reason)
    lines = materialize(clean_catalog(with_reason, *line_columns, "reason"))

    is_valid = F.isnull("reason")
    is_conflict = F.col("is_conflict")
    duplicate_ids = (
        lines.where(is_valid)
        .select("medicine_id", record_hash().alias("print"))
        .groupBy("medicine_id")
        .agg(
            F.when(F.count("*") > 1, F.min("print") != F.max("print")).alias(
                "is_conflict"
            )
        )
        .dropna()
    )
    flagged = lookup_join(
        lines, materialize_and_broadcast_if_small(duplicate_ids), "medicine_id", "left"
    )
    unique_records = flagged.where(is_valid & is_conflict.isNull()).select(
        MEDICINES.names
    )
    exact_duplicates = flagged.where(is_valid & ~is_conflict).select(MEDICINES.names)
    final_reason = F.coalesce("reason", F.when(is_conflict, "conflicting_id")).alias(
        "reason"
    )
    return CatalogValidationResult(
        medicines=unique_records.unionByName(exact_duplicates.distinct()),
        rejects=flagged.select(*line_columns, final_reason).dropna(subset="reason"),
    )


def _standardize_column_names(raw: DataFrame) -> DataFrame:
    renamed = raw.withColumnsRenamed(_RENAMES)
    if "is_discontinued" in renamed.columns:
        return renamed
    return renamed.withColumn("is_discontinued", F.lit(None).cast("string"))


def _typed_columns() -> list[Column]:
    parsed = {
        "medicine_id": F.col("medicine_id").try_cast("long"),
        "price_inr": parse_price("price_inr"),
        "is_discontinued": parse_flag("is_discontinued"),
    }
    return [
        (parsed[name] if name in parsed else null_if_missing(name)).alias(name)
        for name in MEDICINES.names
    ]
