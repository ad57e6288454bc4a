"""Streaming lateness metrics for point-of-sale messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxshelf.functions.amounts import zero_if_null
from rxshelf.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from rxshelf.functions.dates import parse_iso_date, utc_date, utc_hour
from rxshelf.sources.partitioned import PartitionedTable
from rxshelf.sources.store import Snapshot, Store, Transaction
from rxshelf.streaming.runner import follow, ensure_job_initialized

_COUNT_COLUMNS = ("messages", "undated", "late", "dated_ahead")
_LATENESS_COUNTS_TABLE = PartitionedTable(
    "lateness_tallies",
    "word long, hour_start timestamp, messages int, undated int, late int, dated_ahead int,"
    " max_days_late int",
    part="unix_seconds(hour_start) div 86400",
)


def start_lateness_stream(
    sales_feed: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts distinct messages per arrival hour and lateness category.

    Spark's state store holds one bitmap per category for each bucket of 64 message IDs. Setting a
    bit is idempotent, so messages are deduplicated map-side and no matter how late they arrive.
    """
    delay = F.col("delay")
    message_id = F.col("message_id")
    conditions = (F.lit(True), delay.isNull(), delay > 0, delay < 0)
    count_exprs = [
        zero_if_null(count_distinct_in_bucket(F.when(condition, message_id))).alias(
            name
        )
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    ]
    days_late = F.datediff(utc_date("received_at"), parse_iso_date("sale_date"))
    bucket_counts = (
        sales_feed.withColumn("delay", days_late)
        .groupBy(
            bitmap_bucket(message_id).alias("word"),
            utc_hour("received_at").alias("hour_start"),
        )
        .agg(*count_exprs, F.greatest(F.max(delay), F.lit(0)).alias("max_days_late"))
    )

    def apply_batch(tx: Transaction, updated_counts: DataFrame) -> None:
        _LATENESS_COUNTS_TABLE.put(
            tx, updated_counts.select("word", "hour_start"), updated_counts
        )

    ensure_job_initialized(store, "lateness", _LATENESS_COUNTS_TABLE.create)
    return follow(
        bucket_counts, store, apply_batch, trigger_interval, output_mode="update"
    )


def hourly_lateness(store: Snapshot) -> DataFrame:
    """Return message counts and maximum delay per UTC arrival hour, including incomplete hours."""
    return (
        _LATENESS_COUNTS_TABLE.read(store)
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("max_days_late").cast("long").alias("max_days_late"),
        )
    )
