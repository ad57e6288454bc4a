"""Test that streams converge to batch results despite chunked, out-of-order input and failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rxshelf.quality.feeds import find_invalid_messages
from rxshelf.sources import files, partitioned
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.store import Snapshot, Store
from rxshelf.streaming import lateness, offers, queries, stock, stockouts
from rxshelf.streaming.demand import FastMovers, MonthlySales, SpikeAlerts
from rxshelf.streaming.depletion import StockDepletion
from rxshelf.streaming.runner import StreamMismatchError, follow, ensure_job_initialized
from rxshelf.streaming.sales import start_sales_streams, ingested_sales
from tests.support import (
    NOW,
    make_arrow_table,
    assert_matches_sql_definition,
    day,
    hours_after_midnight,
    physical_plan,
    values,
)

NUM_CHUNKS = 3


class StreamingInputFolder(Dataset):
    """A streaming source directory that receives feed data one Parquet file at a time."""

    def deliver(self, feed, messages):
        feed_dir = Path(self.folder) / f"{feed}.parquet"
        feed_dir.mkdir(exist_ok=True)
        table = (
            make_arrow_table(feed, messages) if isinstance(messages, list) else messages
        )
        pq.write_table(table, feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )

    def deliver_piece(self, feed, source_dir, chunk_index):
        source_table = pq.read_table(f"{source_dir}/{feed}.parquet")
        self.deliver(feed, source_table[chunk_index::NUM_CHUNKS])


@pytest.fixture
def inbox(spark, tmp_path_factory):
    return StreamingInputFolder(spark, str(tmp_path_factory.mktemp("inbox")))


@pytest.fixture
def run_roughly(inbox, awkward_dir, monkeypatch):
    """Return a runner that writes the edge-case feeds in chunks, restarting the stream for each.

    The second chunk fails once just before its commit to the store, and the third just after.
    """
    monkeypatch.setattr(partitioned, "MAX_FOLDERS_PER_PART", 2)
    original_publish = files.publish_text

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_publish(*args)
        raise InterruptedError

    def run_with_failures(start_stream, *feeds):
        for chunk_index, failing_publish in enumerate(
            [None, fail_before_commit, fail_after_commit]
        ):
            for feed in feeds:
                inbox.deliver_piece(feed, awkward_dir, chunk_index)
            if failing_publish:
                with monkeypatch.context() as patch:
                    patch.setattr(files, "publish_text", failing_publish)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        start_stream(*map(inbox.stream, feeds)).awaitTermination()
            start_stream(*map(inbox.stream, feeds)).awaitTermination()

    return run_with_failures


def test_low_stock_alerts_match_batch_result(spark, awkward_dir, store, run_roughly):
    medicines_df, inventory_df, *_ = Dataset(spark, awkward_dir).tables()
    run_roughly(
        lambda feed_df: stock.start_low_stock_streams(
            feed_df, inventory_df, medicines_df, store
        ),
        "stock_feed",
    )
    alerts_df = stock.low_stock_alerts(store.snapshot())
    assert_matches_sql_definition(
        alerts_df, queries.stream_low_stock_alerts, awkward_dir
    )


def test_expiry_risk_matches_batch_result(spark, awkward_dir, store, run_roughly):
    medicines_df, inventory_df, *_ = Dataset(spark, awkward_dir).tables()
    run_roughly(
        lambda feed_df: stock.start_expiry_risk_streams(
            feed_df, inventory_df, medicines_df, store, NOW
        ),
        "stock_feed",
    )
    risk_df = stock.live_expiry_risk(store.snapshot())
    assert_matches_sql_definition(risk_df, queries.stream_expiry_risk, awkward_dir)


def test_sales_after_stockout_match_batch_result(
    spark, awkward_dir, store, run_roughly
):
    medicines_df = Dataset(spark, awkward_dir).medicines
    run_roughly(
        lambda *feed_dfs: stockouts.start_stockout_streams(
            *feed_dfs, medicines_df, store
        ),
        "stock_feed",
        "sales_feed",
    )
    matches_df = stockouts.sales_after_stockout(store.snapshot())
    assert_matches_sql_definition(
        matches_df, queries.stream_sales_after_stockout, awkward_dir
    )


def test_cost_increase_alerts_match_batch_result(
    spark, awkward_dir, store, run_roughly
):
    suppliers_df = Dataset(spark, awkward_dir).suppliers
    run_roughly(
        lambda feed_df: offers.start_cost_increase_stream(feed_df, suppliers_df, store),
        "offer_feed",
    )
    alerts_df = offers.cost_rise_alerts(store.snapshot())
    assert_matches_sql_definition(
        alerts_df, queries.stream_cost_rise_alerts, awkward_dir
    )


def test_only_newer_quote_clears_cost_increase_alert(given, store, inbox):
    suppliers_df = given(suppliers=[{"unit_cost": 4.0}]).suppliers
    for quote_hour, cost, expected_costs in [
        (5, 4.21, [4.21]),
        (3, 4.0, [4.21]),
        (8, 4.2, []),
    ]:
        quote = {
            "message_id": quote_hour,
            "quoted_at": hours_after_midnight(quote_hour),
            "unit_cost": cost,
        }
        inbox.deliver("offer_feed", [quote])
        offers.start_cost_increase_stream(
            inbox.stream("offer_feed"), suppliers_df, store
        ).awaitTermination()
        assert (
            values(offers.cost_rise_alerts(store.snapshot()), "quoted_cost")
            == expected_costs
        )


def test_lateness_is_idempotent_on_full_redelivery(
    awkward_dir, store, inbox, run_roughly
):
    run_roughly(
        lambda feed_df: lateness.start_lateness_stream(feed_df, store), "sales_feed"
    )
    for chunk_index in range(NUM_CHUNKS):
        inbox.deliver_piece("sales_feed", awkward_dir, chunk_index)
    redelivered_df = inbox.stream("sales_feed", files_per_batch=2)
    lateness.start_lateness_stream(redelivered_df, store).awaitTermination()
    lateness_df = lateness.hourly_lateness(store.snapshot())
    assert_matches_sql_definition(lateness_df, queries.stream_late_sales, awkward_dir)


def test_late_arriving_earlier_message_retracts_superseded_sale(given, store, inbox):
    dataset = given(
        medicines=[{}, {}],
        inventory=[{}, {"medicine_id": 2}],
        sales_transactions=[{"quantity_sold": 2, "sale_date": day(-89)}],
    )
    spike_alerts = SpikeAlerts(dataset.sales, NOW)
    depletion = StockDepletion(dataset.inventory, NOW)
    fast_movers = FastMovers(dataset.sales, dataset.medicines, NOW)
    reports = [spike_alerts, depletion, fast_movers]

    def ingest_and_read_reports(message):
        inbox.deliver("sales_feed", [message | {"transaction_id": 50}])
        start_sales_streams(
            inbox.stream("sales_feed"), dataset.medicines, store, reports
        ).awaitTermination()
        return [values(report.read(store.snapshot())) for report in reports]

    assert ingest_and_read_reports({"message_id": 9, "quantity_sold": 100}) == [
        [(1, day(1), 100, 2, 50)],
        [(1, 0, 9, 9)],
        [(1, "Alpha", 102, 2)],
    ]
    assert ingest_and_read_reports(
        {"message_id": 8, "medicine_id": 2, "received_at": hours_after_midnight(24)}
    ) == [
        [],
        [(2, 99, None, None)],
        [(2, "Alpha", 1, 1)],
    ]


def test_running_stream_processes_new_files_with_aqe_enabled(store, inbox):
    plans = []

    def process_batch(tx, batch_df):
        plans.append(physical_plan(batch_df.distinct()))
        tx.append("messages", batch_df)

    inbox.deliver("sales_feed", [{}])
    ensure_job_initialized(store, "copy", lambda tx: None)
    query = follow(
        inbox.stream("sales_feed").distinct(), store, process_batch, "0 seconds"
    )
    try:
        query.processAllAvailable()
        inbox.deliver("sales_feed", [{"message_id": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(store.read("messages"), "message_id")) == [1, 2]
    # Skew join handling within a micro-batch requires adaptive query execution (AQE).
    assert all("AdaptiveSparkPlan" in plan for plan in plans)


def test_store_rejects_different_streaming_job(given, store):
    dataset = given()
    lateness.start_lateness_stream(
        dataset.stream("sales_feed"), store
    ).awaitTermination()
    with pytest.raises(ValueError, match="belongs to the job lateness"):
        start_sales_streams(dataset.stream("sales_feed"), dataset.medicines, store)


def test_stream_rejects_store_with_missing_checkpoint(spark, store, inbox, tmp_path):
    inbox.deliver("sales_feed", [{}])
    lateness.start_lateness_stream(inbox.stream("sales_feed"), store).awaitTermination()
    restored_store = Store(spark, str(tmp_path / "restored without its checkpoint"))
    with restored_store.transaction() as tx:
        tx.marks |= store.snapshot().marks
    with pytest.raises(StreamMismatchError, match="checkpoint"):
        lateness.start_lateness_stream(inbox.stream("sales_feed"), restored_store)


def test_uncounted_stock_expires_when_event_time_passes_expiry_date(
    given, store, inbox
):
    dataset = given(
        medicines=[{}], inventory=[{}, {"expiry_date": day(3), "stock_quantity": 7}]
    )
    inbox.deliver("stock_feed", [{}])
    inputs = inbox.stream("stock_feed"), dataset.inventory, dataset.medicines
    query = stock.start_expiry_risk_streams(*inputs, store, NOW, "0 seconds")
    try:
        for hour, expected_bucket in [(48, "1_<=30d"), (49, "0_expired")]:
            inbox.deliver(
                "stock_feed",
                [{"message_id": hour, "counted_at": hours_after_midnight(hour)}],
            )
            query.processAllAvailable()
            risk_rows = sorted(values(stock.live_expiry_risk(store.snapshot())))
            assert risk_rows == [
                ("North", expected_bucket, 1, 7),
                ("North", "5_>180d", 1, 100),
            ]
    finally:
        query.stop()


def test_rows_scanned_for_old_id_stay_constant_when_history_grows_tenfold(
    given, store, inbox, monkeypatch
):
    dataset = given(
        medicines=[{}], inventory=[{"stock_quantity": 10**6}], sales_transactions=[{}]
    )
    reports = [
        MonthlySales(dataset.sales),
        FastMovers(dataset.sales, dataset.medicines, NOW),
        SpikeAlerts(dataset.sales, NOW),
        StockDepletion(dataset.inventory, NOW),
    ]
    scanned_paths = set()
    original_scan = Snapshot._scan
    monkeypatch.setattr(
        Snapshot,
        "_scan",
        lambda *args: scanned_paths.update(args[2]) or original_scan(*args),
    )

    def make_sale(index, message_id):
        time_fields = {
            "sale_date": day(8 + index // 100).isoformat(),
            "received_at": hours_after_midnight(index * 0.24),
        }
        return time_fields | {"message_id": message_id, "transaction_id": 10 + index}

    def ingest_and_count_scanned_rows(messages):
        inbox.deliver("sales_feed", messages)
        scanned_paths.clear()
        start_sales_streams(
            inbox.stream("sales_feed"), dataset.medicines, store, reports
        ).awaitTermination()
        scanned_dirs = [Path(path.removeprefix("file:")) for path in scanned_paths]
        part_files = [
            file for directory in scanned_dirs for file in directory.glob("part-*")
        ]
        return sum(pq.read_metadata(file).num_rows for file in part_files)

    ingest_and_count_scanned_rows(
        [make_sale(index, 10 + index) for index in range(100)]
    )
    baseline_count = ingest_and_count_scanned_rows(
        [make_sale(5, 1) | {"quantity_sold": 2}]
    )
    ingest_and_count_scanned_rows(
        [make_sale(index, 10 + index) for index in range(100, 1000)]
    )
    assert (
        ingest_and_count_scanned_rows([make_sale(6, 2) | {"quantity_sold": 2}])
        == baseline_count
        < 20
    )
    assert (
        ingested_sales(store.snapshot()).agg(F.sum("quantity_sold")).first()[0] == 1002
    )


def test_stockout_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(stockouts, "PAIRS_PER_TASK", 1000)
    medicine_id = F.lit(1).alias("medicine_id")
    event_time = F.lit(hours_after_midnight(1))
    sales_df = (
        spark.range(2000)
        .toDF("transaction_id")
        .select("*", medicine_id, event_time.alias("received_at"))
    )
    stock_counts_df = stockouts.explode_time_slots(
        spark.range(30).select("id", medicine_id, event_time.alias("counted_at"))
    )
    matches_df = stockouts.join_sales_to_stockouts(sales_df, stock_counts_df)
    partition_sizes = values(
        matches_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000
