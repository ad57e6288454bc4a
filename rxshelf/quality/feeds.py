"""Validation of incoming feed messages. A message may be delivered more than once.

To join a feed against the catalog only once, pass its `find_unknown_medicine_ids` result to each
check as `unknown_ids`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.dates import season_of
from rxshelf.operators.joins import (
    materialize_and_broadcast_if_small,
    filter_by_keys,
    lookup_join,
)
from rxshelf.operators.selection import first_per_key
from rxshelf.quality.rules import (
    filter_in_catalog,
    with_rejection_reason,
    filter_well_formed,
)
from rxshelf.scratch import materialize


def with_season(sales: DataFrame) -> DataFrame:
    """Add a `season` column derived from `sale_date`."""
    return sales.withColumn("season", season_of("sale_date"))


def filter_well_formed_sales(sales_feed: DataFrame) -> DataFrame:
    """Keep complete sales messages with a positive quantity and valid `sale_date`, cast to date."""
    messages = filter_well_formed("sales_transactions", sales_feed)
    return messages.withColumn("sale_date", F.col("sale_date").try_cast("date"))


def filter_valid_sales(
    sales_feed: DataFrame, medicines: DataFrame, unknown_ids: DataFrame | None = None
) -> DataFrame:
    """Return messages that satisfy the sales constraints, with `season`, keeping duplicates."""
    return with_season(
        filter_in_catalog(filter_well_formed_sales(sales_feed), medicines, unknown_ids)
    )


def accepted_sales(
    sales_feed: DataFrame, medicines: DataFrame, unknown_ids: DataFrame | None = None
) -> DataFrame:
    """Deduplicate valid sales by transaction, keeping the lowest `message_id`, and add `season`."""
    valid_sales = filter_valid_sales(sales_feed, medicines, unknown_ids).drop("season")
    return with_season(first_per_key(valid_sales, ["transaction_id"], ["message_id"]))


def valid_counts(
    stock_feed: DataFrame, medicines: DataFrame, unknown_ids: DataFrame | None = None
) -> DataFrame:
    """Return stock counts that satisfy the inventory table's constraints, keeping duplicates."""
    return filter_in_catalog(
        filter_well_formed("inventory", stock_feed), medicines, unknown_ids
    )


def filter_valid_quotes(
    offer_feed: DataFrame, medicines: DataFrame, unknown_ids: DataFrame | None = None
) -> DataFrame:
    """Return quotes that satisfy the suppliers table's constraints, keeping duplicates."""
    return filter_in_catalog(
        filter_well_formed("suppliers", offer_feed), medicines, unknown_ids
    )


def find_invalid_messages(
    table_name: str,
    feed: DataFrame,
    medicines: DataFrame,
    unknown_ids: DataFrame | None = None,
) -> DataFrame:
    """Return distinct messages that violate a constraint of the target table, with a `reason`."""
    return (
        with_rejection_reason(table_name, feed, medicines, unknown_ids)
        .where(F.isnotnull("reason"))
        .distinct()
    )


def refused_sales(
    sales_feed: DataFrame, sales: DataFrame, medicines: DataFrame
) -> DataFrame:
    """Return the distinct rejected sales messages, each with its `reason`.

    Besides invalid messages, this includes messages for an existing transaction
    (`already_stored`) and later messages for an accepted one: `resent` if the payload matches the
    accepted message, otherwise `conflict`.
    """
    checked_feed = materialize(
        with_rejection_reason("sales_transactions", sales_feed, medicines)
    )
    payload = F.struct("medicine_id", "quantity_sold", "sale_date")
    existing_sales = filter_by_keys(sales, sales_feed.select("transaction_id"))
    first_message = F.min(F.struct("message_id", payload.alias("sale"))).alias("first")
    duplicate_transactions = materialize_and_broadcast_if_small(
        checked_feed.where(F.isnull("reason"))
        .groupBy("transaction_id")
        .agg(first_message, F.count("*").alias("messages"))
        .join(
            existing_sales.selectExpr("transaction_id", "true AS stored"),
            "transaction_id",
            "left",
        )
        .where(F.col("stored") | (F.col("messages") > 1))
    )
    duplicate_reason = (
        F.when(F.col("stored"), "already_stored")
        .when(F.col("message_id") == F.col("first.message_id"), None)
        .when(payload == F.col("first.sale"), "resent")
        .when(payload != F.col("first.sale"), "conflict")
    )
    classified_feed = lookup_join(
        checked_feed, duplicate_transactions, "transaction_id", "left"
    ).select(
        *sales_feed.columns, F.coalesce("reason", duplicate_reason).alias("reason")
    )
    return classified_feed.where(F.isnotnull("reason")).distinct()
