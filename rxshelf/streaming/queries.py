"""One-off runs of the streaming jobs.

Each query processes all available feed data in an input directory, writes to a new store in the
shared working directory, and returns the resulting table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.store import Snapshot
from rxshelf.streaming import lateness, offers, stock, stockouts
from rxshelf.streaming.demand import FastMovers, MonthlySales, SpikeAlerts
from rxshelf.streaming.depletion import StockDepletion
from rxshelf.streaming.sales import LiveReport, start_sales_streams, ingested_sales


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales feed and return the deduplicated sales, tagged with their season."""
    return ingested_sales(_run_sales_stream(Dataset(spark, data_dir)))


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales report, updated incrementally with new and late-arriving sales."""
    dataset = Dataset(spark, data_dir)
    report = MonthlySales(dataset.sales)
    return report.read(_run_sales_stream(dataset, report))


def stream_fast_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 20 fastest-moving medicines over a sliding 90-day window."""
    dataset = Dataset(spark, data_dir)
    report = FastMovers(dataset.sales, dataset.medicines, as_of)
    return report.read(_run_sales_stream(dataset, report))


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return alerts for days when a medicine's new sales exceed twice its daily baseline."""
    dataset = Dataset(spark, data_dir)
    report = SpikeAlerts(dataset.sales, as_of)
    return report.read(_run_sales_stream(dataset, report))


def stream_stock_depletion(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each medicine's remaining stock and the sales that caused low stock and a stockout."""
    dataset = Dataset(spark, data_dir)
    report = StockDepletion(dataset.inventory, as_of)
    return report.read(_run_sales_stream(dataset, report))


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of sales that are late, future-dated or missing a parseable date."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    lateness.start_lateness_stream(
        dataset.stream("sales_feed"), store
    ).awaitTermination()
    return lateness.hourly_lateness(store.snapshot())


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open low-stock alerts after applying stock counts, which may arrive out of order."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    counts = dataset.stream("stock_feed")
    stock.start_low_stock_streams(
        counts, dataset.inventory, dataset.medicines, store
    ).awaitTermination()
    return stock.low_stock_alerts(store.snapshot())


def stream_expiry_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the expiry heat map, updated incrementally from stock counts."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    counts = dataset.stream("stock_feed")
    queries = stock.start_expiry_risk_streams(
        counts, dataset.inventory, dataset.medicines, store, as_of
    )
    queries.awaitTermination()
    return stock.live_expiry_risk(store.snapshot())


def stream_sales_after_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales received within 24 hours after a warehouse stockout of the same medicine."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    counts = dataset.stream("stock_feed")
    sales = dataset.stream("sales_feed")
    stockouts.start_stockout_streams(
        counts, sales, dataset.medicines, store
    ).awaitTermination()
    return stockouts.sales_after_stockout(store.snapshot())


def stream_cost_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for offers whose latest quote is more than 5% above the stored cost."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    offers.start_cost_increase_stream(
        dataset.stream("offer_feed"), dataset.suppliers, store
    ).awaitTermination()
    return offers.cost_rise_alerts(store.snapshot())


def _run_sales_stream(dataset: Dataset, *reports: LiveReport) -> Snapshot:
    store = dataset.working_copy()
    start_sales_streams(
        dataset.stream("sales_feed"), dataset.medicines, store, reports
    ).awaitTermination()
    return store.snapshot()
