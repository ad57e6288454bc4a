"""Transfers and substitutions that cover shortages from existing stock before reordering."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import zero_if_null, sum_if
from rxshelf.functions.shelf import is_low, is_overstocked, is_usable
from rxshelf.functions.text import squash
from rxshelf.operators.allocation import allocate_surplus
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.selection import top_two_per_key
from rxshelf.scratch import materialize

# Medicines are interchangeable when all of these columns match.
_SUBSTITUTE_KEY = ["warehouse_location", "composition1", "composition2"]


def stock_transfers(
    inventory: DataFrame, medicines: DataFrame, as_of: datetime
) -> DataFrame:
    """Plan transfers of active medicines from warehouses above the reorder level to those below."""
    balance = sum_if(is_usable(as_of), "stock_quantity") - F.sum("reorder_level")
    balances = (
        inventory.groupBy("medicine_id", "warehouse_location")
        .agg(balance.alias("balance"))
        .join(medicines.where(~F.col("is_discontinued")), "medicine_id", "left_semi")
    )
    transfers = allocate_surplus(balances, ["medicine_id"], "warehouse_location")
    return transfers.toDF(
        "medicine_id", "from_warehouse", "to_warehouse", "units_moved"
    )


def substitutes_for_low_stock(
    inventory: DataFrame, medicines: DataFrame, as_of: datetime
) -> DataFrame:
    """Find the cheapest well-stocked substitute in the same warehouse for each low-stock row.

    Avoids joining each row to every candidate. A row only has to exclude its own medicine, so the
    candidate count and the two cheapest candidates per substitute key are sufficient.
    """
    stock_status = materialize(_get_substitution_status(inventory, medicines, as_of))
    cheapest_is_self = F.col("best.medicine_id") == F.col("medicine_id")
    substitute = F.when(cheapest_is_self, F.col("runner_up")).otherwise(F.col("best"))
    candidates = stock_status.where("is_candidate")
    cheapest_two = top_two_per_key(
        candidates, _SUBSTITUTE_KEY, ["price_inr", "medicine_id"]
    )
    candidate_summary = cheapest_two.join(
        candidates.groupBy(*_SUBSTITUTE_KEY).count(), _SUBSTITUTE_KEY
    )
    substitutes = lookup_join(
        stock_status.where("has_low_row"), candidate_summary, _SUBSTITUTE_KEY, "left"
    ).select(
        "medicine_id",
        "warehouse_location",
        (zero_if_null("count") - F.col("is_candidate").cast("long")).alias(
            "substitute_count"
        ),
        substitute["medicine_id"].alias("substitute_id"),
        substitute["price_inr"].alias("substitute_price_inr"),
    )
    low_stock = inventory.where(is_low()).select(
        "inventory_id", "medicine_id", "warehouse_location"
    )
    return lookup_join(low_stock, substitutes, ["medicine_id", "warehouse_location"])


def _get_substitution_status(
    inventory: DataFrame, medicines: DataFrame, as_of: datetime
) -> DataFrame:
    """Flag whether each medicine needs a substitute or qualifies as one, per warehouse."""
    stock_flags = inventory.groupBy("medicine_id", "warehouse_location").agg(
        F.bool_or(is_low()).alias("has_low_row"),
        F.bool_or(is_overstocked(factor=1) & is_usable(as_of)).alias("has_spare"),
    )
    is_sellable = ~F.col("is_discontinued") & (zero_if_null("price_inr") > 0)
    return stock_flags.join(medicines, "medicine_id").select(
        "medicine_id",
        "warehouse_location",
        squash("short_composition1").alias("composition1"),
        squash("short_composition2").alias("composition2"),
        "price_inr",
        "has_low_row",
        (F.col("has_spare") & is_sellable & (F.col("composition1") != "")).alias(
            "is_candidate"
        ),
    )
