"""User-facing exports: report CSVs, chart data and the stock valuation.

Each report or chart is a single file at a fixed path, overwritten on rerun. The valuation and
unbounded reports can span any number of files, and each rerun writes a new version.
"""

import logging
import threading
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from rxshelf.demand import movers, seasons, spikes
from rxshelf.demand.totals import calendar_sales, top_sellers, units_sold
from rxshelf.functions import ColumnOrName
from rxshelf.functions.amounts import zero_if_null
from rxshelf.functions.shelf import RISK_BUCKETS
from rxshelf.operators.parallel import map_concurrently, run_concurrently
from rxshelf.operators.selection import union_with_labels, sum_by, top_n, union_all
from rxshelf.procurement import offers, reorder
from rxshelf.schemas import Tables
from rxshelf.scratch import materialize, scratch_dir
from rxshelf.sources import files
from rxshelf.sources.report_csv import (
    read_csv_parts,
    read_report_csv,
    write_partitioned_csv,
    write_csv_parts,
    write_report_csv,
)
from rxshelf.stock import expiry, levels, value

_log = logging.getLogger(__name__)

CHARTS = ("top10_fast_movers", "monthly_trend", "expiry_heatmap")
_CHART_POINT_SCHEMA = "ordinal long, label string, bucket string, amount long"
_CHART_BAR_LIMIT = 10

# The maximum number of best sellers in any report.
_BEST_SELLER_LIMIT = 10


class UnknownReportError(ValueError):
    """Raised when a requested report name does not exist."""


class ReportInputs:
    """The tables, as-of timestamp and intermediate results shared by a run's reports and charts.

    Each result is computed on first access and memoized.
    """

    def __init__(self, tables: Tables, as_of: datetime, reports: Collection[str]):
        self.medicines, self.inventory, self.sales, self.suppliers = tables
        self.as_of = as_of
        self._reports = reports
        self._results: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @property
    def totals(self) -> DataFrame:
        """Units sold per medicine and season, from one sales scan shared by five reports."""
        return self._once(
            "totals", lambda: materialize(units_sold(self.sales, "season"))
        )

    @property
    def best_sellers(self) -> DataFrame:
        """Units sold for the best sellers."""
        return self._once(
            "best_sellers",
            lambda: _materialize_single_partition(
                top_sellers(self.totals, _BEST_SELLER_LIMIT)
            ),
        )

    @property
    def fast_movers(self) -> DataFrame:
        """The fast mover report, whose top rows also feed its bar chart."""
        return self._once(
            "fast_movers",
            lambda: movers.top_fast_movers(self.sales, self.medicines, self.as_of),
        )

    @property
    def spiking(self) -> DataFrame:
        """The medicines with the largest sales spikes."""
        return self._once(
            "spiking",
            lambda: _materialize_single_partition(
                spikes.find_spiking_medicines(self.sales, self.medicines)
            ),
        )

    @property
    def calendar(self) -> DataFrame:
        """Sales per date, from one sales scan shared by all daily and monthly outputs."""
        return self._once(
            "calendar",
            lambda: _materialize_single_partition(
                calendar_sales(self.sales, self._followed())
            ),
        )

    def _followed(self) -> DataFrame:
        report_names = [name for name in self._reports if name in _REPORT_DEPENDENCIES]
        medicine_dfs = map_concurrently(
            self.sales.sparkSession,
            report_names,
            lambda name: _REPORT_DEPENDENCIES[name](self),
        )
        return (
            union_all(medicine_dfs.values()).coalesce(1)
            if medicine_dfs
            else self.medicines.limit(0)
        )

    def _once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]


def _materialize_single_partition(rows: DataFrame) -> DataFrame:
    """Materialize rows bounded by a limit or date range, using one partition to avoid shuffles."""
    return materialize(rows).coalesce(1)


# The standard reports, keyed by output file name.
REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "A1_low_stock_alert": lambda inputs: levels.low_stock_alert(
        inputs.inventory, inputs.medicines
    ),
    "A2_expiring_soon": lambda inputs: expiry.expiring_soon(
        inputs.inventory, inputs.medicines, inputs.as_of
    ),
    "A3_inventory_value_by_manufacturer": lambda inputs: value.inventory_value_by_manufacturer(
        inputs.inventory, inputs.medicines
    ),
    "B1_top_fast_movers_90d": lambda inputs: inputs.fast_movers,
    "B2_sales_velocity": lambda inputs: movers.sales_velocity(
        inputs.calendar, inputs.medicines, totals=inputs.best_sellers
    ),
    "B3_sales_spikes": lambda inputs: spikes.sales_spikes(
        inputs.calendar, inputs.medicines, spiking=inputs.spiking
    ),
    "C1_overstock_near_expiry": lambda inputs: expiry.overstock_near_expiry(
        inputs.inventory, inputs.medicines, inputs.as_of
    ),
    "C2_discontinued_in_stock": lambda inputs: value.discontinued_in_stock(
        inputs.inventory, inputs.medicines
    ),
    "D1_monthly_sales_by_season": lambda inputs: seasons.monthly_sales_by_season(
        inputs.calendar, counted_in="transactions"
    ),
    "D2_top_per_season": lambda inputs: seasons.top_per_season(
        inputs.totals, inputs.medicines
    ),
    "D3_seasonal_restocking_recs": lambda inputs: seasons.seasonal_restocking_recs(
        inputs.totals, inputs.medicines, inputs.inventory, inputs.as_of
    ),
    "E1_reorder_quantity": lambda inputs: reorder.reorder_quantity(
        inputs.totals, inputs.medicines, inputs.inventory, inputs.suppliers
    ),
    "E2_supplier_cost_ranking": lambda inputs: offers.supplier_cost_ranking(
        inputs.best_sellers, inputs.medicines, inputs.suppliers
    ),
}

# Maps each report that tracks daily sales of selected medicines to those medicines.
_REPORT_DEPENDENCIES: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "B2_sales_velocity": lambda inputs: inputs.best_sellers,
    "B3_sales_spikes": lambda inputs: inputs.spiking,
}

# Reports whose row count grows with the data. E2 lists every offer for the best sellers.
UNBOUNDED_REPORTS = {"E2_supplier_cost_ranking"}


def export_reports_and_charts(
    tables: Tables, as_of: datetime, out_dir: str
) -> list[dict[str, DataFrame]]:
    """Run `run_reports` and `export_chart_data` with shared sales scans, and return both results."""
    medicines, inventory, sales, _ = tables
    shared_inputs = ReportInputs(tables, as_of, REPORTS)
    return run_concurrently(
        sales.sparkSession,
        lambda: run_reports(tables, as_of, out_dir, list(REPORTS), shared_inputs),
        lambda: export_chart_data(
            medicines, inventory, sales, as_of, out_dir, shared_inputs
        ),
    )


def run_reports(
    tables: Tables,
    as_of: datetime,
    out_dir: str,
    names: list[str] | None = None,
    shared_inputs: ReportInputs | None = None,
) -> dict[str, DataFrame]:
    """Write the named `REPORTS` (all by default) to `<out_dir>/<name>.csv` and read them back.

    `UNBOUNDED_REPORTS` are written as ordered part files, versioned under `<out_dir>/<name>`.
    `shared_inputs`, if given, must be built for the same tables, `as_of` and reports.
    """
    requested = dict.fromkeys(names or REPORTS)
    inputs = shared_inputs or ReportInputs(tables, as_of, requested)
    if unknown := requested.keys() - REPORTS.keys():
        raise UnknownReportError(
            f"no report named {min(unknown)}; there are {', '.join(REPORTS)}"
        )

    def export(name: str) -> DataFrame:
        report = REPORTS[name](inputs)
        if name in UNBOUNDED_REPORTS:
            saved_df = write_csv_parts(report, f"{out_dir}/{name}")
        else:
            saved_df = write_report_csv(report, out_dir, name)
        _log.info("exported %s", name)
        return saved_df

    return map_concurrently(tables.medicines.sparkSession, requested, export)


def read_report(
    spark: SparkSession, out_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the latest export of one of the `REPORTS`."""
    if name in UNBOUNDED_REPORTS:
        return read_csv_parts(spark, f"{out_dir}/{name}")
    return read_report_csv(spark, out_dir, name, schema)


def export_chart_data(
    medicines: DataFrame,
    inventory: DataFrame,
    sales: DataFrame,
    as_of: datetime,
    out_dir: str,
    shared_inputs: ReportInputs | None = None,
) -> dict[str, DataFrame]:
    """Write each dashboard chart's points to `<out_dir>/chart_<name>.parquet` and read them back.

    A point has a 1-based `ordinal`, a `label`, an `amount` and, in the heat map, a `bucket`.
    Passing `shared_inputs` from reports on the same tables and `as_of` avoids both sales scans.
    """
    spark = sales.sparkSession
    if shared_inputs:
        top_movers = top_n(
            shared_inputs.fast_movers,
            _CHART_BAR_LIMIT,
            F.desc("total_sold"),
            "medicine_id",
        )
    else:
        top_movers = movers.top_fast_movers(
            sales, medicines, as_of, limit=_CHART_BAR_LIMIT
        )
    monthly_sales = seasons.monthly_trend(
        shared_inputs.calendar if shared_inputs else sales
    )
    risk_matrix = expiry.expiry_risk_matrix(inventory, as_of)
    heatmap_cells = risk_matrix.unpivot(
        "warehouse_location", list(RISK_BUCKETS), "bucket", "n_skus"
    )
    by_sales_desc = [-F.col("total_sold"), "medicine_id"]
    chart_builders = {
        "top10_fast_movers": lambda: _build_chart_points(
            top_movers, by_sales_desc, "name", "total_sold"
        ),
        "monthly_trend": lambda: _build_chart_points(
            monthly_sales, ["month"], "month", "units_sold"
        ),
        "expiry_heatmap": lambda: _build_chart_points(
            heatmap_cells,
            ["warehouse_location", "bucket"],
            "warehouse_location",
            "n_skus",
        ),
    }

    def export(chart: str) -> DataFrame:
        staging_dir = scratch_dir(spark, "chart")
        chart_builders[chart]().write.parquet(staging_dir)
        files.concat_part_files(spark, staging_dir, _chart_path(out_dir, chart))
        return read_chart(spark, out_dir, chart)

    return map_concurrently(spark, CHARTS, export)


def _build_chart_points(
    rows: DataFrame, order: list[ColumnOrName], label_col: str, amount_col: str
) -> DataFrame:
    """Build numbered chart points in a single partition, which is safe as chart data is small."""
    bucket = F.col("bucket") if "bucket" in rows.columns else F.lit(None).cast("string")
    ordinal = F.row_number().over(Window.orderBy(*order)).cast("long")
    points = rows.select(ordinal, label_col, bucket, amount_col).coalesce(1)
    return points.toDF("ordinal", "label", "bucket", "amount")


def read_chart(spark: SparkSession, out_dir: str, chart: str) -> DataFrame:
    """Read the latest export of a chart's points."""
    path = files.require(spark, _chart_path(out_dir, chart), f"chart {chart}")
    return spark.read.schema(_CHART_POINT_SCHEMA).parquet(path)


def _chart_path(out_dir: str, chart: str) -> str:
    return f"{out_dir}/chart_{chart}.parquet"


def export_stock_valuation(
    inventory: DataFrame, medicines: DataFrame, out_dir: str
) -> DataFrame:
    """Write every stock row with its value as CSV partitioned by warehouse, and read it back.

    Every task writes to each partition directory, so the largest warehouse is spread across tasks.
    """
    valuation = value.stock_valuation(inventory, medicines)
    return write_partitioned_csv(
        valuation, f"{out_dir}/stock_valuation", per="warehouse_location"
    )


def compute_control_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """Return each output's header, row count and last numeric column sum, for reconciliation."""

    def select_last_numeric(rows: DataFrame) -> DataFrame:
        numeric_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        ]
        return rows.select(F.col(numeric_cols[-1]).cast("double").alias("amount"))

    amounts = union_with_labels(
        {name: select_last_numeric(rows) for name, rows in outputs.items()},
        "output_name",
    )
    headers = [",".join(rows.columns) for rows in outputs.values()]
    header_by_name = F.map_from_arrays(F.lit(list(outputs)), F.lit(headers))
    totals = (
        sum_by(amounts, "output_name").coalesce(1).sortWithinPartitions("output_name")
    )
    return totals.select(
        "output_name",
        header_by_name[F.col("output_name")].alias("header"),
        "row_count",
        zero_if_null("amount").alias("last_number_total"),
    )
