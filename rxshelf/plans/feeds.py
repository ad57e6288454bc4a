"""Apply the four feeds to the store. Each operation is idempotent."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxshelf.catalog.cleaning import CHANGE_ORDER, get_latest_versions
from rxshelf.functions.text import null_if_missing
from rxshelf.operators.joins import lookup_join, filter_new_rows
from rxshelf.operators.parallel import run_concurrently
from rxshelf.operators.selection import first_per_key, last_per_key, union_all
from rxshelf.plans.derived import propagate_append, invalidate_derived_tables
from rxshelf.plans.numbering import with_new_ids
from rxshelf.plans.tables import apply_storage_layout, with_key_column
from rxshelf.procurement.offers import OFFER_KEY, OFFER_TERMS
from rxshelf.quality import feeds
from rxshelf.quality.rules import find_unknown_medicine_ids, with_rejection_reason
from rxshelf.schemas import get_primary_key
from rxshelf.scratch import materialize
from rxshelf.sources.changes import append_new, replace_keys, upsert, upsert_newer
from rxshelf.sources.store import Transaction

CATALOG_QUARANTINE = "catalog_quarantine"
SALES_QUARANTINE = "sales_quarantine"
STOCK_QUARANTINE = "stock_quarantine"
OFFER_QUARANTINE = "offer_quarantine"
REJECTED_OFFER_BATCHES = "refused_offer_batches"
APPENDED_OFFER_LINES = "appended_offer_lines"

_QUARANTINE_TABLES = {
    "inventory": STOCK_QUARANTINE,
    "sales_transactions": SALES_QUARANTINE,
    "suppliers": OFFER_QUARANTINE,
}


def append_sales(tx: Transaction, sales_feed: DataFrame) -> None:
    """Append accepted sales that are not already stored, and quarantine invalid messages."""
    name = "sales_transactions"
    tx.require(name)

    def append(medicines: DataFrame, unknown_ids: DataFrame) -> None:
        accepted = apply_storage_layout(
            name, feeds.accepted_sales(sales_feed, medicines, unknown_ids)
        )
        propagate_append(tx, name, append_new(tx, name, accepted, "transaction_id"))

    _apply_and_quarantine(tx, name, sales_feed, append)


def receipts_table_name(table_name: str) -> str:
    """Return the name of the table mapping rows from `append_messages` to their source messages."""
    return f"receipts_of_{table_name}"


def append_messages(tx: Transaction, name: str, feed: DataFrame) -> None:
    """Append stock, sales or offer messages, with or without ids, and quarantine invalid ones.

    Messages with an id are deduplicated, keeping the first, and skipped if the id already exists.
    Messages without an id are assigned one, in message order. Receipts (`message_id`, `row_id`,
    `was_numbered`) are recorded so that no message is appended twice.
    """
    key = get_primary_key(name)
    medicines = tx.read("medicines")
    tx.ensure(receipts_table_name(name), StructType.fromDDL("message_id long"))
    # Temporarily rename the primary key to exempt it from the not-null check.
    renamed = with_key_column(name, feed).distinct().withColumnRenamed(key, "row_id")
    messages = materialize(
        with_rejection_reason(name, renamed, medicines)
    ).withColumnRenamed("row_id", key)
    invalid = messages.dropna(subset="reason").select(*feed.columns, "reason")
    append_new(tx, _QUARANTINE_TABLES[name], invalid, "message_id")

    valid = messages.where(F.isnull("reason"))
    if name == "sales_transactions":
        sale_date = F.col("sale_date").try_cast("date")
        valid = feeds.with_season(valid.withColumn("sale_date", sale_date))
    deduplicated = first_per_key(valid.dropna(subset=key), [key], ["message_id"])
    candidates = filter_new_rows(deduplicated, tx.read(name), key).unionByName(
        valid.where(F.isnull(key))
    )
    new_rows = filter_new_rows(
        materialize(candidates), tx.read(receipts_table_name(name)), "message_id"
    )
    new_rows = new_rows.withColumn("was_numbered", F.isnull(key))
    with_ids = new_rows.where("NOT was_numbered")
    without_ids = new_rows.where("was_numbered")
    rows = with_ids.unionByName(
        with_new_ids(tx, name, without_ids, ["message_id"], beside=with_ids)
    )
    receipts = rows.select("message_id", F.col(key).alias("row_id"), "was_numbered")
    run_concurrently(
        tx.spark,
        lambda: propagate_append(
            tx, name, tx.append(name, apply_storage_layout(name, rows))
        ),
        lambda: tx.append(receipts_table_name(name), receipts),
    )


def quarantine_sales(tx: Transaction, sales_feed: DataFrame) -> None:
    """Quarantine all rejected sales messages, including duplicates and conflicts.

    Run this before `append_sales`, after which all the feed's transactions are already stored.
    """
    rejected = feeds.refused_sales(
        sales_feed, tx.read("sales_transactions"), tx.read("medicines")
    )
    append_new(tx, SALES_QUARANTINE, rejected, "message_id")


def merge_catalog(tx: Transaction, catalog_feed: DataFrame) -> None:
    """Upsert the latest version of each medicine. No rows are deleted.

    Versions without an id or a name are quarantined.
    """
    tx.require("medicines")
    incomplete = catalog_feed.where(F.isnull("id") | null_if_missing("name").isNull())
    invalid = incomplete.distinct().withColumn("reason", F.lit("missing_field"))
    run_concurrently(
        tx.spark,
        lambda: _merge_versioned_rows(
            tx, "medicines", get_latest_versions(catalog_feed), CHANGE_ORDER
        ),
        lambda: append_new(tx, CATALOG_QUARANTINE, invalid, "message_id"),
    )


def merge_stock(tx: Transaction, stock_feed: DataFrame) -> None:
    """Upsert the latest valid stock count for each inventory row, and quarantine invalid counts."""
    version_cols = ["counted_at", "message_id"]
    tx.require("inventory")

    def merge(medicines: DataFrame, unknown_ids: DataFrame) -> None:
        valid = feeds.valid_counts(stock_feed, medicines, unknown_ids)
        _merge_versioned_rows(
            tx,
            "inventory",
            last_per_key(valid, ["inventory_id"], version_cols),
            version_cols,
        )

    _apply_and_quarantine(tx, "inventory", stock_feed, merge)


def merge_offers(tx: Transaction, offer_feed: DataFrame) -> None:
    """Upsert the latest valid quote per supplier and medicine, updating all matching offers.

    Invalid quotes are quarantined.
    """
    tx.require("suppliers")

    def merge(medicines: DataFrame, unknown_ids: DataFrame) -> None:
        _upsert_quotes(
            tx, feeds.filter_valid_quotes(offer_feed, medicines, unknown_ids)
        )

    _apply_and_quarantine(tx, "suppliers", offer_feed, merge)


def append_offer_batches(tx: Transaction, offer_feed: DataFrame) -> None:
    """Append each new offer batch (price list) atomically, rejecting it if any line is invalid.

    Appended offers keep their `batch_id`. Rejected batches are recorded with their number of
    `violations` per `reason` until a later run accepts them. Lines that arrive after their batch
    was appended are quarantined.
    """
    tx.require("suppliers")
    tx.ensure("suppliers", offer_feed.select("batch_id").schema)
    tx.ensure(APPENDED_OFFER_LINES, offer_feed.select("message_id", "batch_id").schema)
    appended_lines = tx.read(APPENDED_OFFER_LINES)
    appended_batches = appended_lines.select("batch_id").distinct()
    new_lines = lookup_join(
        offer_feed.distinct(),
        appended_lines.select("message_id"),
        "message_id",
        "left_anti",
    )
    late_lines = lookup_join(new_lines, appended_batches, "batch_id").withColumn(
        "reason", F.lit("list_already_appended")
    )
    append_new(tx, OFFER_QUARANTINE, late_lines, "message_id")

    pending_lines = lookup_join(new_lines, appended_batches, "batch_id", "left_anti")
    lines = with_rejection_reason(
        "suppliers", materialize(pending_lines), tx.read("medicines")
    )
    grouped_violations = lines.dropna(subset="reason").groupBy("batch_id", "reason")
    rejected_batches = grouped_violations.agg(F.count("*").alias("violations"))
    replace_keys(
        tx,
        REJECTED_OFFER_BATCHES,
        lines.select("batch_id").distinct(),
        rejected_batches,
    )

    accepted_lines = lookup_join(lines, rejected_batches, "batch_id", "left_anti").drop(
        "reason", "quoted_at"
    )
    offers = with_new_ids(tx, "suppliers", accepted_lines, ["message_id"])
    tx.append(APPENDED_OFFER_LINES, offers.select("message_id", "batch_id"))
    propagate_append(tx, "suppliers", tx.append("suppliers", offers.drop("message_id")))


def _apply_and_quarantine(
    tx: Transaction,
    name: str,
    feed: DataFrame,
    apply_fn: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Run `apply_fn(medicines, unknown_ids)` and the quarantine step, finding unknown ids once."""
    medicines = tx.read("medicines")
    unknown_ids = find_unknown_medicine_ids(feed, medicines)
    run_concurrently(
        tx.spark,
        lambda: apply_fn(medicines, unknown_ids),
        lambda: _quarantine_invalid(tx, name, feed, unknown_ids),
    )


def _quarantine_invalid(
    tx: Transaction, name: str, feed: DataFrame, unknown_ids: DataFrame
) -> None:
    invalid = feeds.find_invalid_messages(name, feed, tx.read("medicines"), unknown_ids)
    append_new(tx, _QUARANTINE_TABLES[name], invalid, "message_id")


def _merge_versioned_rows(
    tx: Transaction, name: str, rows: DataFrame, version_cols: Sequence[str]
) -> None:
    if upsert_newer(tx, name, rows, get_primary_key(name), version_cols):
        invalidate_derived_tables(tx, name)


def _upsert_quotes(tx: Transaction, valid_quotes: DataFrame) -> None:
    version_cols = ["quoted_at", "message_id"]
    latest_quotes = materialize(
        last_per_key(valid_quotes.drop("batch_id"), OFFER_KEY, version_cols)
    )
    tx.ensure("suppliers", latest_quotes.schema)
    existing_offers = tx.read("suppliers")

    # An offer that was never quoted has null version fields, so any quote compares as newer.
    target = existing_offers.withColumn("_held", F.struct(*version_cols)).drop(
        *version_cols, *OFFER_TERMS
    )
    updates = lookup_join(target, latest_quotes, OFFER_KEY).where(
        F.struct(*version_cols) > F.col("_held")
    )
    unmatched_quotes = latest_quotes.join(
        existing_offers.select(OFFER_KEY).distinct(), OFFER_KEY, "left_anti"
    )
    inserts = with_new_ids(tx, "suppliers", unmatched_quotes, ["message_id"])
    changes = materialize(union_all([updates.drop("_held"), inserts]))
    if upsert(tx, "suppliers", changes, "supplier_id"):
        invalidate_derived_tables(tx, "suppliers")
