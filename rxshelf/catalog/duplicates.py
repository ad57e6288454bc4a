"""Detect duplicate product listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.functions.shelf import is_low
from rxshelf.functions.text import squash
from rxshelf.operators.components import connected_components
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.selection import sum_by, union_all
from rxshelf.operators.typos import TYPO_KEY_COLUMNS, build_hash_key, with_typo_keys
from rxshelf.scratch import materialize

_PRODUCT_COLUMNS = [
    "manufacturer_name",
    "pack_size_label",
    "short_composition1",
    "short_composition2",
]
_PRODUCT_KEY = ("product_high", "product_low")


def duplicate_listing_groups(medicines: DataFrame) -> DataFrame:
    """Group duplicate listings, using each group's smallest medicine id as its `group_id`.

    Listings match if, ignoring case and spaces, they have the same manufacturer, pack and
    composition and their names are within edit distance 1. Groups are the connected components
    of these matches.
    """
    variant_keys = [*_PRODUCT_KEY, "name"]
    key_exprs = build_hash_key(_PRODUCT_KEY, *map(squash, _PRODUCT_COLUMNS)) | {
        "name": squash("name")
    }
    listings = materialize(
        medicines.withColumns(key_exprs).select("medicine_id", *variant_keys)
    )
    # Collapse exact duplicates into one node per name variant.
    variants = materialize(
        listings.groupBy(variant_keys).agg(
            F.min("medicine_id").alias("node"), F.count("*").alias("copies")
        )
    )
    components = connected_components(_build_typo_edges(variants))
    grouped = variants.join(components, "node", "left").withColumn(
        "group_id", F.coalesce("component", "node")
    )
    group_sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    duplicates = lookup_join(
        grouped, group_sizes.where(F.col("group_size") > 1), "group_id"
    )
    return lookup_join(listings, duplicates, variant_keys).select(
        "medicine_id", "group_id", "group_size"
    )


def merged_listing_totals(
    medicines: DataFrame, inventory: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate stock and sales for each group of duplicate listings.

    `covered_by_twin` flags groups where a listing, summed over its stock rows, is below its
    reorder level but the group as a whole is not, so no reorder is needed.
    """
    stock = inventory.select("medicine_id", "stock_quantity", "reorder_level")
    units_sold = sales.select("medicine_id", F.col("quantity_sold").alias("units_sold"))
    listings = (
        duplicate_listing_groups(medicines)
        .join(
            sum_by(union_all([stock, units_sold]), "medicine_id"), "medicine_id", "left"
        )
        .fillna(0)
    )
    is_covered = F.bool_or(is_low()) & (
        F.sum("stock_quantity") >= F.sum("reorder_level")
    )
    return listings.groupBy("group_id", "group_size").agg(
        F.sum("stock_quantity").alias("stock_units"),
        F.sum("reorder_level").alias("reorder_level"),
        F.sum("units_sold").alias("units_sold"),
        is_covered.alias("covered_by_twin"),
    )


def _build_typo_edges(variants: DataFrame) -> DataFrame:
    """Build edges from each name variant to the smallest node id for each of its typo keys."""
    keyed = with_typo_keys(variants, "name", *_PRODUCT_KEY)
    return keyed.select(
        "node", F.min("node").over(Window.partitionBy(*TYPO_KEY_COLUMNS)).alias("first")
    )
