"""Sales feed ingestion and incremental report updates.

Deduplication keeps the valid message with the lowest ID per transaction. If that message arrives
late, the previously accepted sale is retracted, so reports receive signed changes, not just inserts.
"""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.functions.dates import utc_date
from rxshelf.operators.joins import materialize_and_broadcast_if_small, filter_new_rows
from rxshelf.operators.parallel import map_concurrently, run_concurrently
from rxshelf.quality.feeds import find_invalid_messages, filter_valid_sales
from rxshelf.schemas import SALES
from rxshelf.scratch import materialize
from rxshelf.sources.changes import write_sorted
from rxshelf.sources.partitioned import PartitionedTable
from rxshelf.sources.store import Snapshot, Store, Transaction
from rxshelf.streaming.runner import get_batch_medicines, ensure_job_initialized
from rxshelf.streaming.winners import (
    DeduplicationSpec,
    StreamingQueryGroup,
    start_deduplication_streams,
)

_SALE_SCHEMA = (
    "transaction_id long, medicine_id long, quantity_sold long, sale_date date, season string,"
    " message_id long, received_at timestamp, received_on date"
)
_INVALID_SALE_SCHEMA = (
    "message_id long, transaction_id long, medicine_id long, quantity_sold long,"
    " sale_date string, received_at timestamp, reason string, received_on date"
)

ACCEPTED_SALES = PartitionedTable(
    "accepted_sales", f"{_SALE_SCHEMA}, weight long", part="received_on"
)
INVALID_SALES = PartitionedTable(
    "sales_quarantine", _INVALID_SALE_SCHEMA, part="received_on"
)
_STORED_IDS = "stored_transaction_ids"

FIRST_SALE = DeduplicationSpec(
    "sale", _SALE_SCHEMA, key="transaction_id", rank="message_id"
)
_FIRST_DELIVERY = DeduplicationSpec(
    "invalid_sale", _INVALID_SALE_SCHEMA, key="message_id"
)
_LATEST_ARRIVAL = DeduplicationSpec(
    "arrival", "received_on date", key="0", rank="-unix_date(received_on)"
)


class SalesBatch(NamedTuple):
    """Signed `changes` to the accepted sales, and the feed's latest `received_on` if it advanced."""

    changes: DataFrame
    arrivals: DataFrame


class LiveReport(Protocol):
    """A report maintained incrementally from accepted sales."""

    def seed(self, tx: Transaction) -> None:
        """Write the report's initial state, before any messages are processed."""

    def update(self, tx: Transaction, batch: SalesBatch) -> None:
        """Apply a micro-batch to the report."""

    def read(self, store: Snapshot) -> DataFrame:
        """Return the report as of the last commit."""


def start_sales_streams(
    sales_feed: DataFrame,
    medicines: DataFrame,
    store: Store,
    reports: Sequence[LiveReport] = (),
    trigger_interval: str | None = None,
) -> StreamingQueryGroup:
    """Store accepted sales, quarantine invalid messages, and update the reports in one commit."""

    def initialize(tx: Transaction) -> None:
        ACCEPTED_SALES.create(tx)
        INVALID_SALES.create(tx)
        for report in reports:
            report.seed(tx)

    def build_candidates(messages: DataFrame) -> list[DataFrame]:
        batch_medicines = get_batch_medicines(messages, medicines)
        dated_messages = messages.withColumn("received_on", utc_date("received_at"))
        return run_concurrently(
            store.spark,
            lambda: get_sale_candidates(messages, batch_medicines),
            lambda: _FIRST_DELIVERY.entries(
                find_invalid_messages(
                    "sales_transactions", dated_messages, batch_medicines
                )
            ),
            lambda: _LATEST_ARRIVAL.entries(
                dated_messages.select("received_on").distinct()
            ),
        )

    def apply_valid_sales(tx: Transaction, batch: DataFrame) -> None:
        sales = SalesBatch(
            materialize(FIRST_SALE.changes(batch)), _LATEST_ARRIVAL.changes(batch)
        )
        ACCEPTED_SALES.append(tx, sales.changes)
        map_concurrently(tx.spark, reports, lambda report: report.update(tx, sales))

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        invalid = _FIRST_DELIVERY.changes(batch)
        run_concurrently(
            tx.spark,
            lambda: apply_valid_sales(tx, batch),
            lambda: INVALID_SALES.append(tx, invalid),
        )

    job_name = "+".join(["sales", *sorted(type(report).__name__ for report in reports)])
    ensure_job_initialized(store, job_name, initialize)
    return start_deduplication_streams(
        sales_feed, store, build_candidates, apply_batch, trigger_interval
    )


def get_sale_candidates(messages: DataFrame, medicines: DataFrame) -> DataFrame:
    """Return a batch's valid sales as deduplication candidates for `FIRST_SALE`."""
    valid_sales = filter_valid_sales(messages, medicines)
    return FIRST_SALE.entries(
        valid_sales.withColumn("received_on", utc_date("received_at"))
    )


def ingested_sales(store: Snapshot) -> DataFrame:
    """Return the currently accepted sales with their source message IDs.

    A retracted message is never accepted again, so an anti-join on the few retractions is enough.
    This avoids shuffling the entire changelog to sum its weights.
    """
    changes = ACCEPTED_SALES.read(store)
    weight = F.col("weight")
    retracted_ids = materialize_and_broadcast_if_small(
        changes.where(weight < 0).select("message_id")
    )
    current_sales = changes.where(weight > 0).join(
        retracted_ids, "message_id", "left_anti"
    )
    return current_sales.select(*SALES.names, "message_id")


def save_stored_transaction_ids(tx: Transaction, sales: DataFrame) -> None:
    """Write sorted historical transaction IDs for `exclude_stored_transactions`, if not yet saved."""
    if _STORED_IDS not in tx:
        write_sorted(tx, _STORED_IDS, sales.select("transaction_id"))


def exclude_stored_transactions(store: Snapshot, changes: DataFrame) -> DataFrame:
    """Drop changes for transactions that were in the sales history before the stream started."""
    return filter_new_rows(changes, store.read(_STORED_IDS), "transaction_id")


def aggregate_net_sales(changes: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate signed sales changes into net `units` and `transactions` per key."""
    units = F.sum(F.col("quantity_sold") * F.col("weight"))
    return changes.groupBy(*keys).agg(
        units.alias("units"), F.sum("weight").alias("transactions")
    )
