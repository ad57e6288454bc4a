"""Stream-stream join of stockouts (zero stock counts) to sales received in the next 24 hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import quotient
from rxshelf.functions.dates import MICROS_PER_DAY, utc_date
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import get_shuffle_partitions
from rxshelf.operators.selection import union_all
from rxshelf.quality.feeds import valid_counts
from rxshelf.scratch import materialize
from rxshelf.sources.partitioned import PartitionedTable
from rxshelf.sources.store import Snapshot, Store, Transaction
from rxshelf.streaming.runner import get_batch_medicines, ensure_job_initialized
from rxshelf.streaming.sales import ACCEPTED_SALES, FIRST_SALE, get_sale_candidates
from rxshelf.streaming.winners import (
    DeduplicationSpec,
    StreamingQueryGroup,
    start_deduplication_streams,
    consolidate_changes,
)

# Join on time slots to limit the number of pairs that the range filter later discards.
_SLOTS_PER_DAY = 8
_SLOT_MICROS = MICROS_PER_DAY // _SLOTS_PER_DAY

# Target number of joined pairs per task. Determines the salt count for each medicine and slot.
PAIRS_PER_TASK = 200_000

_STOCKOUT_SCHEMA = "count_message_id long, medicine_id long, warehouse_location string, counted_at timestamp"
_FIRST_DELIVERY = DeduplicationSpec(
    "stockout", _STOCKOUT_SCHEMA, key="count_message_id"
)
_STOCKOUTS_TABLE = PartitionedTable(
    "stockout_slots",
    f"{_STOCKOUT_SCHEMA}, slot long, received_on date",
    part="received_on",
)
_MATCHES_TABLE = PartitionedTable(
    "sales_after_stockout",
    "count_message_id long, transaction_id long, medicine_id long, warehouse_location string,"
    " quantity_sold long, received_at timestamp, received_on date, weight long",
    part="received_on",
)


def start_stockout_streams(
    stock_feed: DataFrame,
    sales_feed: DataFrame,
    medicines: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQueryGroup:
    """Join each stockout to the medicine's sales received in the following 24 hours.

    Either side may arrive first, with any delay: new sales are joined to earlier stockouts, and new
    stockouts to all sales so far. Both tables are pruned to the date partitions the batch
    references. `every` is the optional trigger interval.
    """
    feeds = {"count": stock_feed, "sale": sales_feed}

    def initialize(tx: Transaction) -> None:
        for table in (ACCEPTED_SALES, _STOCKOUTS_TABLE, _MATCHES_TABLE):
            table.create(tx)

    def build_candidates(batch: DataFrame) -> list[DataFrame]:
        counts, sales = (
            batch.dropna(subset=name).select(f"{name}.*") for name in feeds
        )
        batch_medicines = get_batch_medicines(union_all([counts, sales]), medicines)
        stockouts = valid_counts(
            counts.where(F.col("stock_quantity") == 0), batch_medicines
        )
        stockouts = stockouts.withColumnRenamed("message_id", "count_message_id")
        return [
            _FIRST_DELIVERY.entries(stockouts),
            get_sale_candidates(sales, batch_medicines),
        ]

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        lookup_keys = ["received_on", "medicine_id"]
        sales = materialize(FIRST_SALE.changes(batch))
        stockouts = materialize(
            explode_time_slots(_FIRST_DELIVERY.changes(batch).drop("weight"))
        )
        earlier_stockouts = _STOCKOUTS_TABLE.read(tx, sales.select(lookup_keys))
        _STOCKOUTS_TABLE.append(tx, stockouts)
        ACCEPTED_SALES.append(tx, sales)
        all_sales = ACCEPTED_SALES.read(tx, stockouts.select(lookup_keys))
        matches = [
            join_sales_to_stockouts(sales, earlier_stockouts),
            join_sales_to_stockouts(all_sales, stockouts),
        ]
        _MATCHES_TABLE.append(tx, union_all(matches))

    ensure_job_initialized(store, "stockouts", initialize)
    combined_feed = union_all(
        feed.select(F.struct("*").alias(name)) for name, feed in feeds.items()
    )
    return start_deduplication_streams(
        combined_feed, store, build_candidates, apply_batch, every
    )


def sales_after_stockout(store: Snapshot) -> DataFrame:
    """Return one row per stockout and sale pair matched so far."""
    return consolidate_changes(_MATCHES_TABLE.read(store).drop("received_on"))


def explode_time_slots(stockouts: DataFrame) -> DataFrame:
    """Explode each stockout into one row per `slot` in its 24-hour window, with the slot's date."""
    first_slot = _slot_index("counted_at")
    exploded = stockouts.withColumn(
        "slot", F.explode(F.sequence(first_slot, first_slot + _SLOTS_PER_DAY))
    )
    slot_start = F.timestamp_micros(F.col("slot") * _SLOT_MICROS)
    return exploded.withColumn("received_on", utc_date(slot_start))


def join_sales_to_stockouts(sales: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Join sales to stockouts (from `explode_time_slots`) counted in the preceding 24 hours.

    A key with few input rows can produce many pairs, and adaptive query execution does not detect
    this output skew. Pairs are therefore counted first to choose a salt count per key. Sales are
    then salted, and stockouts are replicated for each salt.
    """
    join_keys = ["slot", "medicine_id"]
    num_partitions = get_shuffle_partitions(sales)
    sales = sales.withColumn("slot", _slot_index("received_at"))
    stockouts = stockouts.drop("received_on")
    n_sales = sales.groupBy(join_keys).agg(F.count("*").alias("n_sales"))
    n_stockouts = stockouts.groupBy(join_keys).agg(F.count("*").alias("n_stockouts"))
    required_salts = F.ceil(F.col("n_sales") / PAIRS_PER_TASK * F.col("n_stockouts"))
    salt_counts = n_sales.join(n_stockouts, join_keys).select(
        *join_keys, F.least(required_salts, "n_sales").alias("salts")
    )
    salt_counts = materialize(salt_counts)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            lookup_join(df, salt_counts, join_keys)
            .withColumn("salt", salt)
            .drop("salts")
        )
        return df.repartition(num_partitions, *join_keys, "salt")

    pairs = salt_and_repartition(
        sales, F.pmod(F.xxhash64("transaction_id"), "salts")
    ).join(
        salt_and_repartition(
            stockouts, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        ),
        [*join_keys, "salt"],
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("counted_at")
    return pairs.where((delay_micros >= 0) & (delay_micros < MICROS_PER_DAY))


def _slot_index(timestamp_col: str) -> Column:
    micros = F.unix_micros(timestamp_col)
    return quotient(micros - F.pmod(micros, F.lit(_SLOT_MICROS)), _SLOT_MICROS)
