"""Streaming alerts for cost increases in supplier quotes."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxshelf.functions.money import Money
from rxshelf.operators.joins import filter_by_keys
from rxshelf.operators.selection import last_per_key
from rxshelf.procurement.offers import OFFER_KEY
from rxshelf.quality.rules import filter_well_formed
from rxshelf.sources.changes import write_sorted
from rxshelf.sources.partitioned import PartitionedTable, id_partition_expr
from rxshelf.sources.store import Snapshot, Store, Transaction
from rxshelf.streaming.runner import follow, ensure_job_initialized

_STORED_COSTS = "stored_costs"
_ALERTS = PartitionedTable(
    "cost_rise_alerts",
    "medicine_id long, supplier_name string, stored_cost double, quoted_cost double,"
    " quoted_at timestamp",
    part=id_partition_expr("medicine_id"),
)


def start_cost_increase_stream(
    offer_feed: DataFrame,
    suppliers: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    factor: float = 1.05,
) -> StreamingQuery:
    """Keep an alert open while a supplier's latest quote exceeds `factor` times its stored cost.

    The stored cost is the supplier's lowest unit cost for the medicine; quotes without one raise no
    alert. Spark's state store holds the latest quote per supplier and medicine, so older quotes
    that arrive out of order are ignored.
    """
    quotes = filter_well_formed("suppliers", offer_feed).drop(
        "batch_id", "lead_time_days"
    )
    latest_quotes = last_per_key(quotes, OFFER_KEY, ["quoted_at", "message_id"])

    def initialize(tx: Transaction) -> None:
        grouped = suppliers.groupBy("medicine_id", "supplier_name")
        write_sorted(
            tx, _STORED_COSTS, grouped.agg(F.min("unit_cost").alias("stored_cost"))
        )
        _ALERTS.create(tx)

    def apply_batch(tx: Transaction, updated_quotes: DataFrame) -> None:
        updated_keys = updated_quotes.select("medicine_id", "supplier_name")
        cost_increases = (
            filter_by_keys(tx.read(_STORED_COSTS), updated_keys)
            .join(
                updated_quotes.withColumnRenamed("unit_cost", "quoted_cost"), OFFER_KEY
            )
            .where(
                Money.of("stored_cost") * Decimal(str(factor)) < Money.of("quoted_cost")
            )
        )
        _ALERTS.put(tx, updated_keys, cost_increases)

    ensure_job_initialized(store, "cost_rises", initialize)
    return follow(
        latest_quotes, store, apply_batch, trigger_interval, output_mode="update"
    )


def cost_rise_alerts(store: Snapshot) -> DataFrame:
    """Return the open alerts, one per supplier and medicine."""
    return _ALERTS.read(store)
