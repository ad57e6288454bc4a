"""Detect list price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.text import pack_form, pack_size, squash
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import compute_medians
from rxshelf.scratch import materialize

_PEER_GROUP_KEYS = ["composition1", "composition2", "pack_form"]


def unit_price_outliers(
    medicines: DataFrame, factor: float = 3, min_peers: int = 5
) -> DataFrame:
    """Return medicines whose unit price is more than `factor` times above or below the peer median.

    Peers have the same composition and pack form, regardless of pack size.
    """
    size = F.col("pack_size")
    price = F.col("price_inr")
    parsed = medicines.where((price > 0) & F.isnotnull("short_composition1")).select(
        "medicine_id",
        price,
        pack_size("pack_size_label").alias("pack_size"),
        squash("short_composition1").alias("composition1"),
        squash("short_composition2").alias("composition2"),
        pack_form("pack_size_label").alias("pack_form"),
    )
    listings = (
        materialize(parsed).where(size > 0).withColumn("unit_price", price / size)
    )
    medians = compute_medians(listings, _PEER_GROUP_KEYS, "unit_price").where(
        F.col("row_count") >= min_peers
    )
    unit_price = F.col("unit_price")
    median = F.col("median")
    return (
        lookup_join(listings, medians, _PEER_GROUP_KEYS)
        .where((unit_price > median * factor) | (unit_price < median / factor))
        .select(
            "medicine_id",
            "pack_size",
            unit_price,
            F.col("row_count").alias("peer_count"),
            median.alias("median_unit_price"),
        )
    )
