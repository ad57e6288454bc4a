"""Exactly-once writes of streaming micro-batches to a store."""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxshelf.operators.joins import filter_by_keys
from rxshelf.scratch import materialize
from rxshelf.sources import files
from rxshelf.sources.store import Store, Transaction

_log = logging.getLogger(__name__)


class StreamMismatchError(ValueError):
    """Raised when a store was written by another job or by a stream whose checkpoint is lost."""


def ensure_job_initialized(
    store: Store, job_name: str, initialize: Callable[[Transaction], None]
) -> None:
    """Run `initialize` once on a new store, or check that this job can resume an existing one."""
    with store.transaction() as tx:
        if "stream" not in tx.marks:
            initialize(tx)
            tx.marks |= {"stream": job_name, "last_batch": -1}
        if tx.marks["stream"] != job_name:
            raise StreamMismatchError(
                f"{store.root} belongs to the job {tx.marks['stream']}"
            )
        # A new checkpoint restarts batch IDs at 0, so batches would be skipped as already applied.
        if tx.marks["last_batch"] >= 0 and tx.marks.get("stream_id") != _read_stream_id(
            store
        ):
            raise StreamMismatchError(
                f"the checkpoint of {store.root} is lost; start a new store"
            )


def follow(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream into a store already validated by `ensure_job_initialized`.

    Spark replays the last batch after a failure. If that batch was already committed to the store,
    it is skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as tx:
            if batch_id > tx.marks["last_batch"]:
                _log.info(
                    "applying batch %d of the job %s", batch_id, tx.marks["stream"]
                )
                apply_batch(tx, batch)
                tx.marks |= {
                    "last_batch": batch_id,
                    "stream_id": _read_stream_id(store),
                }
            else:
                _log.info(
                    "batch %d of the job %s was applied before",
                    batch_id,
                    tx.marks["stream"],
                )

    return for_each_batch(
        stream, commit_batch, f"{store.root}/_stream", trigger_interval, output_mode
    )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Materialize each micro-batch and pass it to `batch_handler`.

    With a `trigger_interval` such as "10 minutes", the stream runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize even skipped batches: operator state only advances when a batch is computed.
        batch_handler(_materialize_batch(batch, stream.sparkSession), batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def get_batch_medicines(messages: DataFrame, medicines: DataFrame) -> DataFrame:
    """Return the ID and discontinued flag of each medicine referenced in a micro-batch.

    Joining against this subset avoids shuffling the full catalog for every batch.
    """
    flags = medicines.select("medicine_id", "is_discontinued")
    return materialize(filter_by_keys(flags, messages.select("medicine_id")))


def _materialize_batch(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize the batch in the caller's session, as a stateful stream's lacks skew handling."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return materialize(
            spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}")
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _read_stream_id(store: Store) -> str | None:
    path = f"{store.root}/_stream/metadata"
    if not files.exists(store.spark, path):
        return None
    return json.loads(files.read_text(store.spark, path))["id"]
