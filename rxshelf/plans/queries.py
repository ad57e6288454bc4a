"""Dry runs of the write jobs, for previewing their effect before running them against a store.

Each runs the real job on a working copy of an input directory's tables, in the shared scratch
space, then reads back and returns the output. The input directory is not modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshelf.catalog.comparison import with_merge_action
from rxshelf.clock import AFTER_FEEDS_TIME, SNAPSHOT_TIME
from rxshelf.demand.sketches import rolling_assortment
from rxshelf.operators.parallel import map_concurrently
from rxshelf.operators.selection import union_all
from rxshelf.plans import derived, exports, feeds, loading, tables, update
from rxshelf.plans.rebuild import Rebuild
from rxshelf.schemas import STORE_SCHEMAS, get_primary_key
from rxshelf.scratch import scratch_dir
from rxshelf.sources.catalog_csv import unpack_lines
from rxshelf.sources.dataset import Dataset


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the four tables, and describe their columns."""
    store = Dataset(spark, data_dir).working_copy(*STORE_SCHEMAS)
    with store.transaction() as tx:
        tables.create_tables(tx)
    return tables.describe_tables(store.snapshot())


def load_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog export and return the medicines table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    with store.transaction() as tx:
        loading.load_catalog_csv(tx, unpack_lines(dataset.read("catalog_lines")))
    return store.read("medicines")


def reload_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all four tables against the catalog export, and count loaded and rejected rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy(*STORE_SCHEMAS)
    csv_path = unpack_lines(dataset.read("catalog_lines"))
    with store.transaction() as tx:
        loading.reload_store(
            tx, csv_path, dataset.inventory, dataset.sales, dataset.suppliers
        )
    return loading.summarize_load(store.snapshot())


def seed_store(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the catalog, generate stock, sales and offers for every medicine, and count the rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy()
    with store.transaction() as tx:
        loading.seed_store(
            tx, unpack_lines(dataset.read("catalog_lines")), as_of, n_active=None
        )
    return loading.summarize_load(store.snapshot())


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested medicines from all four tables, and count deleted and remaining rows."""
    dataset = Dataset(spark, data_dir)
    with dataset.working_copy(*STORE_SCHEMAS).transaction() as tx:
        return tables.cascade_delete(tx, dataset.read("medicine_removals"))


def append_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales feed and return the sales table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines", "sales_transactions")
    with store.transaction() as tx:
        feeds.append_sales(tx, dataset.read("sales_feed"))
    return store.read("sales_transactions")


def append_and_number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock, sales and offers appended from the feeds, with source or generated ids."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy(*STORE_SCHEMAS)
    feed_specs = {
        "inventory": ("stock_feed", "stock_quantity"),
        "sales_transactions": ("sales_feed", "quantity_sold"),
        "suppliers": ("offer_feed", "lead_time_days"),
    }

    def append_feed(name: str) -> DataFrame:
        feed_name, amount_col = feed_specs[name]
        feeds.append_messages(tx, name, dataset.read(feed_name))
        rows = tx.read(name).selectExpr(
            f"{get_primary_key(name)} row_id", "medicine_id", f"{amount_col} amount"
        )
        receipts = tx.read(feeds.receipts_table_name(name)).select(
            "row_id", "was_numbered", "message_id"
        )
        return receipts.join(rows, "row_id").select(
            F.lit(name).alias("table_name"), "*"
        )

    with store.transaction() as tx:
        return union_all(map_concurrently(spark, feed_specs, append_feed).values())


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of rejected sales messages and their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines", "sales_transactions")
    with store.transaction() as tx:
        feeds.quarantine_sales(tx, dataset.read("sales_feed"))
    return store.read(feeds.SALES_QUARANTINE).drop("received_at")


def append_offer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every offer batch that has no invalid lines, and return the suppliers table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines", "suppliers")
    with store.transaction() as tx:
        feeds.append_offer_batches(tx, dataset.read("offer_feed"))
    return store.read("suppliers")


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog feed and return the catalog with each medicine's merge action."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines")
    with store.transaction() as tx:
        feeds.merge_catalog(tx, dataset.read("catalog_feed"))
    return with_merge_action(store.read("medicines"), dataset.medicines)


def merge_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stock counts and return the inventory table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines", "inventory")
    with store.transaction() as tx:
        feeds.merge_stock(tx, dataset.read("stock_feed"))
    return store.read("inventory").drop("message_id")


def merge_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each supplier's latest quotes and return the suppliers table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines", "suppliers")
    with store.transaction() as tx:
        feeds.merge_offers(tx, dataset.read("offer_feed"))
    return store.read("suppliers").drop("message_id")


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales totals, then refresh them incrementally from the sales feed."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("medicines", "sales_transactions")
    with store.transaction() as tx:
        derived.write_daily_sales(tx)
    with store.transaction() as tx:
        feeds.append_sales(tx, dataset.read("sales_feed"))
    return store.read(derived.DAILY_SALES)


def approx_rolling_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct medicines sold in rolling 1, 7 and 90-day windows, from stored sketches."""
    store = Dataset(spark, data_dir).working_copy("sales_transactions")
    with store.transaction() as tx:
        derived.write_assortment_sketches(tx)
    return rolling_assortment(store.read(derived.ASSORTMENT_SKETCHES))


def medicine_ingredient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table of medicine ingredients and doses, for querying stock and sales."""
    store = Dataset(spark, data_dir).working_copy("medicines")
    with store.transaction() as tx:
        derived.write_medicine_ingredients(tx)
    return store.read(derived.MEDICINE_INGREDIENTS)


def medicine_profile_table(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the wide table with one row per medicine, for dashboards and ad hoc queries."""
    store = Dataset(spark, data_dir).working_copy(*STORE_SCHEMAS)
    with store.transaction() as tx:
        derived.write_medicine_profiles(tx, as_of)
    return store.read(derived.MEDICINE_PROFILES)


def purchase_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the purchase order lines for all low stock, with quantity, supplier and cost."""
    store = Dataset(spark, data_dir).working_copy(*STORE_SCHEMAS)
    with store.transaction() as tx:
        derived.write_purchase_orders(tx, as_of)
    return store.read(derived.PURCHASE_ORDERS)


def export_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export the thirteen reports as CSV and return the files' control totals."""
    out_dir = scratch_dir(spark, "reports")
    reports = exports.run_reports(Dataset(spark, data_dir).tables(), as_of, out_dir)
    return exports.compute_control_totals(reports).withColumnRenamed(
        "output_name", "report_name"
    )


def export_chart_data(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export the data for the three dashboard charts and return all data points."""
    dataset = Dataset(spark, data_dir)
    out_dir = scratch_dir(spark, "charts")
    chart_dfs = exports.export_chart_data(
        dataset.medicines, dataset.inventory, dataset.sales, as_of, out_dir
    )
    return union_all(
        chart_dfs[chart].select(F.lit(chart).alias("chart"), "*") for chart in chart_dfs
    )


def export_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every inventory row with its value as CSV per warehouse, and read the result back."""
    dataset = Dataset(spark, data_dir)
    out_dir = scratch_dir(spark, "valuation")
    return exports.export_stock_valuation(dataset.inventory, dataset.medicines, out_dir)


def rebuild_and_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a rebuild through the load stage, resume it to report, and return all control totals."""
    dirs = (data_dir, scratch_dir(spark, "store"), scratch_dir(spark, "reports"))
    Rebuild(spark, *dirs, as_of).run(until="load")
    resumed = Rebuild(spark, *dirs, as_of)
    resumed.run()
    return resumed.summary()


def update_and_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = AFTER_FEEDS_TIME
) -> DataFrame:
    """Publish the reports, apply all feeds, overwrite the reports, and return control totals."""
    dataset = Dataset(spark, data_dir)
    out_dir = scratch_dir(spark, "reports")
    store = dataset.working_copy(*STORE_SCHEMAS)
    exports.run_reports(store.tables(), SNAPSHOT_TIME, out_dir)
    reports = update.update_and_publish(dataset, store, out_dir, as_of)
    outputs = store.tables().by_name() | {
        f"{name}.csv": df for name, df in reports.items()
    }
    return exports.compute_control_totals(outputs).drop("header")
