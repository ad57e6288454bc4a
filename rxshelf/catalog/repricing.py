"""List price history and stock revaluation from the catalog change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.catalog.cleaning import CHANGE_ORDER, get_latest_versions
from rxshelf.functions.money import Money
from rxshelf.functions.text import parse_price
from rxshelf.operators.history import build_version_history
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.selection import last_per_key, union_all


def get_price_changes(catalog_feed: DataFrame) -> DataFrame:
    """Return changes with a medicine id and a parseable `price_inr`, ignoring other text fields."""
    price_columns = F.col("id").alias("medicine_id"), parse_price("price").alias(
        "price_inr"
    )
    return catalog_feed.select(*CHANGE_ORDER, *price_columns).dropna()


def list_price_history(medicines: DataFrame, catalog_feed: DataFrame) -> DataFrame:
    """Return list price validity intervals per medicine. The stored price has a null start time."""
    changes = get_price_changes(catalog_feed)
    changes = last_per_key(changes, ["medicine_id", "changed_at"], ["message_id"])
    prices = union_all([changes, medicines.select("medicine_id", "price_inr")])
    return build_version_history(prices, ["medicine_id"], "changed_at", ["price_inr"])


def stock_revaluation(
    inventory: DataFrame, medicines: DataFrame, catalog_feed: DataFrame
) -> DataFrame:
    """Reconcile each warehouse's stock value before and after merging the feed.

    A price changing to or from null affects the reported value without a real gain or loss, so
    those amounts are reported separately.
    """
    change = F.struct("price_inr").alias("change")
    changes = get_latest_versions(catalog_feed).select("medicine_id", change)
    merged_price = F.nvl2("change", "change.price_inr", "price_inr")
    prices = medicines.join(changes, "medicine_id", "left").select(
        "medicine_id", F.col("price_inr").alias("old"), merged_price.alias("new")
    )
    old, new = Money.of("old"), Money.of("new")
    unit_amounts = {
        "value_before_inr": old,
        "price_gain_inr": (new - old).where(old < new),
        "price_loss_inr": (old - new).where(new < old),
        "newly_priced_inr": new.where(F.isnull("old")),
        "now_unpriced_inr": old.where(F.isnull("new")),
        "value_after_inr": new,
    }
    totals = [
        (amount * "stock_quantity").total().rupees().alias(name)
        for name, amount in unit_amounts.items()
    ]
    return (
        lookup_join(inventory, prices, "medicine_id")
        .groupBy("warehouse_location")
        .agg(*totals)
    )
