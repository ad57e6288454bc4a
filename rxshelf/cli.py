"""The command line: `python -m rxshelf COMMAND`, or `__main__.py` under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rxshelf.plans import derived, exports, feeds, loading, tables
from rxshelf.plans.rebuild import STAGES, Rebuild
from rxshelf.plans.update import update_and_publish
from rxshelf.quality.audits import table_row_counts
from rxshelf.quality.constraints import ConstraintError
from rxshelf.registry import all_queries
from rxshelf.schemas import STORE_SCHEMAS
from rxshelf.session import build_session
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.store import Store
from rxshelf.sources.views import run_sql
from rxshelf.streaming import lateness, offers, stock, stockouts
from rxshelf.streaming.demand import FastMovers, MonthlySales, SpikeAlerts
from rxshelf.streaming.depletion import StockDepletion
from rxshelf.streaming.runner import StreamMismatchError
from rxshelf.streaming.sales import start_sales_streams
from rxshelf.streaming.winners import consolidate_changes

# For each kind of change: the input table that holds it, and the job that applies it.
_FEED_JOBS = {
    "catalog": ("catalog_feed", feeds.merge_catalog),
    "refused-sales": ("sales_feed", feeds.quarantine_sales),
    "sales": ("sales_feed", feeds.append_sales),
    "stock": ("stock_feed", feeds.merge_stock),
    "quotes": ("offer_feed", feeds.merge_offers),
    "price-lists": ("offer_feed", feeds.append_offer_batches),
    "new-stock": (
        "stock_feed",
        lambda tx, feed: feeds.append_messages(tx, "inventory", feed),
    ),
    "new-sales": (
        "sales_feed",
        lambda tx, feed: feeds.append_messages(tx, "sales_transactions", feed),
    ),
    "new-offers": (
        "offer_feed",
        lambda tx, feed: feeds.append_messages(tx, "suppliers", feed),
    ),
    "removals": ("medicine_removals", tables.cascade_delete),
}

_STREAM_JOBS = (
    "sales",
    "lateness",
    "low-stock",
    "expiry-risk",
    "cost-rises",
    "stockouts",
)

_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    ConstraintError,
    StreamMismatchError,
    exports.UnknownReportError,
)

_FOLDER_HELP = {
    "input": "folder with a <table>.parquet per input table",
    "store": "folder of the store",
    "state": "folder of the stream's own store",
    "out": "folder for reports and chart data",
    "catalog-csv": "the catalog export: a CSV file, folder or pattern",
}


def create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop and recreate the four tables, empty."""
    store = Store(spark, args.store)
    with store.transaction() as tx:
        tables.create_tables(tx)
    return tables.describe_tables(store.snapshot())


def seed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a catalog export and invent stock, sales and offers for it."""
    store = Store(spark, args.store)
    with store.transaction() as tx:
        loading.seed_store(tx, args.catalog_csv, args.as_of)
    return loading.summarize_load(store.snapshot())


def rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Create and load the store and write all reports; the same arguments resume a stopped run."""
    run = Rebuild(spark, args.input, args.store, args.out, args.as_of, args.catalog_csv)
    run.run(args.until)
    return run.summary() if args.until == STAGES[-1] else None


def apply(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply feeds to the store in the order given, all in one commit."""
    data = Dataset(spark, args.input)
    store = Store(spark, args.store)
    with store.transaction() as tx:
        for feed, job in map(_FEED_JOBS.get, args.changes):
            job(tx, data.read(feed))
    return table_row_counts(store.tables())


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply all feeds and removals in one commit, and publish every report again."""
    data = Dataset(spark, args.input)
    store = Store(spark, args.store)
    saved = update_and_publish(data, store, args.out, args.as_of)
    return exports.compute_control_totals(saved).drop("header")


def derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the daily totals, daily sketches, ingredients, profiles and purchase orders."""
    with Store(spark, args.store).transaction() as tx:
        derived.write_daily_sales(tx)
        derived.write_assortment_sketches(tx)
        derived.write_medicine_ingredients(tx)
        derived.write_medicine_profiles(tx, args.as_of)
        derived.write_purchase_orders(tx, args.as_of)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite tables into well-sorted files, and list the folders that only old commits need."""
    store = Store(spark, args.store)
    with store.transaction() as tx:
        for name in args.tables:
            tables.compact_table(tx, name)
    print(*store.unused_folders(), sep="\n")


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the named reports from the store, or all of them with the chart data."""
    stored = Store(spark, args.store).tables()
    saved = exports.run_reports(stored, args.as_of, args.out, args.names)
    if not args.names:
        medicines, inventory, sales, _ = stored
        saved |= exports.export_chart_data(
            medicines, inventory, sales, args.as_of, args.out
        )
    return exports.compute_control_totals(saved).drop("header")


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the input folder's feeds, against the store's tables."""
    data = Dataset(spark, args.input)
    store = Store(spark, args.store)
    state = Store(spark, args.state)
    medicines = store.tables().medicines
    # After a restart the catalog may be newer, but the other three tables must be the same.
    with state.transaction() as tx:
        opening = store.snapshot(tx.marks.setdefault("opening_commit", store.commits()))
    _, inventory, sales, suppliers = opening.tables()
    if args.job == "sales":
        reports = [
            MonthlySales(sales),
            FastMovers(sales, medicines, args.as_of),
            SpikeAlerts(sales, args.as_of),
            StockDepletion(inventory, args.as_of),
        ]
        running = start_sales_streams(
            data.stream("sales_feed"), medicines, state, reports, args.every
        )
    elif args.job == "lateness":
        running = lateness.start_lateness_stream(
            data.stream("sales_feed"), state, args.every
        )
    elif args.job == "low-stock":
        counts = data.stream("stock_feed")
        running = stock.start_low_stock_streams(
            counts, inventory, medicines, state, args.every
        )
    elif args.job == "expiry-risk":
        inputs = data.stream("stock_feed"), inventory, medicines
        running = stock.start_expiry_risk_streams(
            *inputs, state, args.as_of, args.every
        )
    elif args.job == "cost-rises":
        running = offers.start_cost_increase_stream(
            data.stream("offer_feed"), suppliers, state, args.every
        )
    else:
        both = data.stream("stock_feed"), data.stream("sales_feed")
        running = stockouts.start_stockout_streams(*both, medicines, state, args.every)
    running.awaitTermination()


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one table of a store, or of a stream's store."""
    store = Store(spark, args.store).snapshot()
    if args.table == stock.EXPIRY_RISK:
        return stock.live_expiry_risk(store)
    rows = store.read(args.table)
    return consolidate_changes(rows) if "weight" in rows.columns else rows


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the store's four tables."""
    return run_sql(Store(spark, args.store).tables(), args.text)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one analysis, or a trial of a job that writes, over an input folder."""
    function = all_queries()[args.name]
    clock = (
        {"as_of": args.as_of}
        if "as_of" in inspect.signature(function).parameters
        else {}
    )
    return function(spark, args.input, **clock)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        result = args.command(build_session(), args)
    except _USER_ERRORS as problem:
        raise SystemExit(f"rxshelf: {problem}") from problem
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxshelf")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        summary = command.__doc__
        options = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        options.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            required=command in (rebuild, follow),
            help="the instant to take as now, in ISO format; UTC unless it has an offset",
        )
        options.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        options.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        options.add_argument("--quiet", action="store_true", help="don't log progress")
        return options

    add(create, "store")
    add(seed, "catalog-csv", "store")
    rebuilding = add(rebuild, "input", "store", "out")
    rebuilding.add_argument("--catalog-csv", help=_FOLDER_HELP["catalog-csv"])
    rebuilding.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage"
    )
    add(apply, "input", "store").add_argument("changes", nargs="+", choices=_FEED_JOBS)
    add(update, "input", "store", "out")
    add(derive, "store")
    add(compact, "store").add_argument("tables", nargs="+", choices=STORE_SCHEMAS)
    add(report, "store", "out").add_argument("names", nargs="*")
    following = add(follow, "input", "store", "state")
    following.add_argument("job", choices=_STREAM_JOBS)
    following.add_argument(
        "--every", help="keep running, with a batch every '10 minutes', say"
    )
    add(show, "store").add_argument("table")
    add(sql, "store").add_argument("text")
    add(query, "input").add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    return parser
