"""Low-stock alerts and the expiry heat map, maintained from the stock count feed."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.clock import to_utc
from rxshelf.functions.shelf import days_until, risk_bucket
from rxshelf.operators.joins import filter_by_keys
from rxshelf.operators.selection import sum_by, union_all
from rxshelf.quality.feeds import valid_counts
from rxshelf.scratch import materialize
from rxshelf.sources.changes import write_sorted
from rxshelf.sources.partitioned import (
    PartitionedTable,
    merge_totals,
    id_partition_expr,
)
from rxshelf.sources.store import Snapshot, Store, Transaction
from rxshelf.stock.levels import active_low_stock
from rxshelf.streaming.runner import get_batch_medicines, ensure_job_initialized
from rxshelf.streaming.winners import (
    DeduplicationSpec,
    StreamingQueryGroup,
    start_deduplication_streams,
    with_weight,
)

_STOCK_ROW_SCHEMA = (
    "inventory_id long, medicine_id long, warehouse_location string, stock_quantity long,"
    " reorder_level long"
)
_LATEST_COUNT = DeduplicationSpec(
    "count",
    f"{_STOCK_ROW_SCHEMA}, expiry_date date, counted_at timestamp",
    key="inventory_id",
    rank="~unix_micros(counted_at)",
    tie="~message_id",
)
_ALERTS = PartitionedTable(
    "low_stock_alerts",
    f"{_STOCK_ROW_SCHEMA}, units_short long, counted_at timestamp",
    part=id_partition_expr("inventory_id"),
)

# Row and unit totals per warehouse and expiry date. Risk buckets are assigned at read time.
EXPIRY_RISK = "expiry_risk"
_WAREHOUSE_EXPIRY_KEY = ["warehouse_location", "expiry_date"]
_OPENING_STOCK = "opening_stock"
_EVENT_TIME_MARKER = "latest_count_at"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def start_low_stock_streams(
    stock_feed: DataFrame,
    inventory: DataFrame,
    medicines: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQueryGroup:
    """Keep an alert open for each inventory row of an active medicine whose latest count is low.

    Each row uses its values from `inventory` until its first stock count arrives.
    """

    def initialize(tx: Transaction) -> None:
        opening_stock = inventory.withColumn(
            "counted_at", F.lit(None).cast("timestamp")
        )
        _ALERTS.create(tx, active_low_stock(opening_stock, medicines))

    def apply_changes(tx: Transaction, changes: DataFrame) -> None:
        latest_counts = changes.where(F.col("weight") > 0)
        low_stock = active_low_stock(
            latest_counts, get_batch_medicines(latest_counts, medicines)
        )
        _ALERTS.put(tx, latest_counts.select("inventory_id"), low_stock)

    ensure_job_initialized(store, "low_stock", initialize)
    return _start_stock_count_streams(
        stock_feed, medicines, store, apply_changes, trigger_interval
    )


def low_stock_alerts(store: Snapshot) -> DataFrame:
    """Return the open alerts. `counted_at` is null for rows that have not been counted yet."""
    return _ALERTS.read(store)


def start_expiry_risk_streams(
    stock_feed: DataFrame,
    inventory: DataFrame,
    medicines: DataFrame,
    store: Store,
    as_of: datetime,
    trigger_interval: str | None = None,
) -> StreamingQueryGroup:
    """Update the expiry heat map as stock counts replace inventory rows and event time advances.

    Event time starts at `as_of` and advances to the latest valid count, so uncounted stock ages too.
    """

    def aggregate_by_warehouse_expiry(signed_rows: DataFrame) -> DataFrame:
        return signed_rows.groupBy(_WAREHOUSE_EXPIRY_KEY).agg(
            F.sum("weight").alias("n_skus"),
            F.sum(F.col("stock_quantity") * F.col("weight")).alias("stock_units"),
        )

    def initialize(tx: Transaction) -> None:
        opening_stock = inventory.select(
            "inventory_id", *_WAREHOUSE_EXPIRY_KEY, "stock_quantity"
        )
        write_sorted(tx, _OPENING_STOCK, opening_stock)
        tx.replace(
            EXPIRY_RISK, aggregate_by_warehouse_expiry(with_weight(inventory, 1))
        )
        tx.marks[_EVENT_TIME_MARKER] = to_utc(as_of).isoformat()

    def apply_changes(tx: Transaction, changes: DataFrame) -> None:
        # A count with no matching retraction is the row's first and replaces any opening stock.
        net_weights = sum_by(changes.select("inventory_id", "weight"), "inventory_id")
        first_counted_ids = net_weights.where(F.col("weight") > 0).drop("weight")
        replaced_stock = filter_by_keys(tx.read(_OPENING_STOCK), first_counted_ids)
        deltas = aggregate_by_warehouse_expiry(
            union_all([changes, with_weight(replaced_stock, -1)])
        )
        tx.replace(
            EXPIRY_RISK,
            merge_totals(tx.read(EXPIRY_RISK), deltas, _WAREHOUSE_EXPIRY_KEY),
        )
        latest_micros = changes.agg(F.unix_micros(F.max("counted_at"))).first()[0] or 0
        tx.marks[_EVENT_TIME_MARKER] = max(
            _get_event_time(tx), _EPOCH + timedelta(microseconds=latest_micros)
        ).isoformat()

    ensure_job_initialized(store, "expiry_risk", initialize)
    return _start_stock_count_streams(
        stock_feed, medicines, store, apply_changes, trigger_interval
    )


def live_expiry_risk(store: Snapshot) -> DataFrame:
    """Return row counts (`n_skus`) and `stock_units` per warehouse and non-empty expiry bucket."""
    totals = store.read(EXPIRY_RISK)
    bucketed = totals.withColumn(
        "bucket", risk_bucket(days_until("expiry_date", _get_event_time(store)))
    )
    return sum_by(bucketed.drop("expiry_date"), "warehouse_location", "bucket")


def _get_event_time(store: Snapshot) -> datetime:
    return datetime.fromisoformat(store.marks[_EVENT_TIME_MARKER])


def _start_stock_count_streams(
    stock_feed: DataFrame,
    medicines: DataFrame,
    store: Store,
    apply_changes: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQueryGroup:
    """Track the latest valid count per inventory row and pass signed changes to `apply_changes`."""

    def build_candidates(messages: DataFrame) -> list[DataFrame]:
        return [
            _LATEST_COUNT.entries(
                valid_counts(messages, get_batch_medicines(messages, medicines))
            )
        ]

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        apply_changes(tx, materialize(_LATEST_COUNT.changes(batch)))

    return start_deduplication_streams(
        stock_feed, store, build_candidates, apply_batch, trigger_interval
    )
