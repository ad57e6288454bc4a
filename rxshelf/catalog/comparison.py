"""Compare two versions of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.catalog.cleaning import record_hash
from rxshelf.functions.amounts import zero_if_null
from rxshelf.operators.selection import union_all
from rxshelf.schemas import MEDICINES
from rxshelf.stock.value import stock_units

_COMPARED_COLUMNS = MEDICINES.names[1:]


def catalog_reload_diff(
    medicines: DataFrame, new_catalog: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return the medicines a new catalog would add, change or remove, with their units in stock."""
    old, new = F.col("old"), F.col("new")
    kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    column_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS
    ]
    changed_columns = F.concat_ws(",", *column_diffs)
    return (
        _pack_records(medicines, "old")
        .join(_pack_records(new_catalog, "new"), "medicine_id", "full")
        .where(~old.eqNullSafe(new))
        .join(stock_units(inventory), "medicine_id", "left")
        .select(
            "medicine_id",
            kind.alias("change_kind"),
            F.when(kind == "changed", changed_columns).alias("changed_columns"),
            old["price_inr"].alias("old_price_inr"),
            new["price_inr"].alias("new_price_inr"),
            zero_if_null("stock_units").alias("stock_units"),
        )
    )


def with_merge_action(merged: DataFrame, previous: DataFrame) -> DataFrame:
    """Label each row of the merged catalog with a `merge_action`: inserted, updated or unchanged.

    Only rows from the change feed have a `message_id`, so only those need to be compared.
    """
    previous_hashes = previous.select("medicine_id", record_hash().alias("earlier"))
    action = (
        F.when(
            F.isnull("message_id") | (F.col("earlier") == record_hash()), "unchanged"
        )
        .when(F.isnull("earlier"), "inserted")
        .otherwise("updated")
    )
    upserted = merged.where(F.isnotnull("message_id")).join(
        previous_hashes, "medicine_id", "left"
    )
    combined = union_all([merged.where(F.isnull("message_id")), upserted])
    return combined.select(*MEDICINES.names, action.alias("merge_action"))


def _pack_records(medicines: DataFrame, struct_name: str) -> DataFrame:
    """Pack each medicine's fields into a struct, whose field comparison is null-safe."""
    return medicines.select(
        "medicine_id", F.struct(*_COMPARED_COLUMNS).alias(struct_name)
    )
