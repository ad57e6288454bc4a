"""End-to-end rebuild pipeline: create the store, load it, and generate the reports."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxshelf.clock import to_utc
from rxshelf.operators.selection import union_all
from rxshelf.plans import exports
from rxshelf.plans.loading import reload_store
from rxshelf.plans.tables import create_tables
from rxshelf.sources.catalog_csv import unpack_lines
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.store import Snapshot, Store, Transaction

_log = logging.getLogger(__name__)

STAGES = ("create", "load", "report")


class StageOrderError(RuntimeError):
    """Raised when a required upstream stage has not finished."""


@dataclass(frozen=True)
class Rebuild:
    """A resumable rebuild of the store.

    Each stage commits a completion marker atomically with its changes to the store. Passing the
    same arguments resumes the run; different inputs, outputs or `as_of` start a new one. The
    catalog is read from `catalog_csv` if set, otherwise from the input directory's `catalog_lines`.
    """

    spark: SparkSession
    input_dir: str
    store_dir: str
    out_dir: str
    as_of: datetime
    catalog_csv: str | None = None

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including `until`, and return their names."""
        return [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if self.run_stage(stage)
        ]

    def run_stage(self, stage: str) -> bool:
        """Run a stage unless it has already finished, and return whether it ran."""
        stage_fn = {
            "create": create_tables,
            "load": self._load,
            "report": self._report,
        }[stage]
        with Store(self.spark, self.store_dir).transaction() as tx:
            finished_stages = self._require(tx, STAGES[: STAGES.index(stage)])
            if stage in finished_stages:
                _log.info("the %s stage has finished already", stage)
                return False
            _log.info("starting the %s stage", stage)
            stage_fn(tx)
            tx.marks["rebuild"] = {
                "run": self._identity(),
                "finished": [*finished_stages, stage],
            }
        return True

    def summary(self) -> DataFrame:
        """Read back every table, report and chart of the finished run and return control totals."""
        store = Store(self.spark, self.store_dir).snapshot()
        self._require(store, STAGES)
        read_args = self.spark, self.out_dir
        outputs = {
            "table": store.tables().by_name(),
            "report": {
                name: exports.read_report(
                    *read_args, name, StructType.fromDDL(schema_ddl)
                )
                for name, schema_ddl in store.marks["report_columns"].items()
            },
            "chart": {
                name: exports.read_chart(*read_args, name) for name in exports.CHARTS
            },
        }
        return union_all(
            exports.compute_control_totals(dfs).select(
                F.lit(kind).alias("output_kind"), "*"
            )
            for kind, dfs in outputs.items()
        ).drop("header")

    def _load(self, tx: Transaction) -> None:
        dataset = Dataset(self.spark, self.input_dir)
        csv_path = self.catalog_csv or unpack_lines(dataset.read("catalog_lines"))
        reload_store(tx, csv_path, dataset.inventory, dataset.sales, dataset.suppliers)

    def _report(self, tx: Transaction) -> None:
        reports, _ = exports.export_reports_and_charts(
            tx.tables(), self.as_of, self.out_dir
        )
        tx.marks["report_columns"] = {
            name: df.schema.toDDL() for name, df in reports.items()
        }

    def _identity(self) -> list:
        return [
            self.input_dir,
            self.catalog_csv,
            self.out_dir,
            to_utc(self.as_of).isoformat(),
        ]

    def _require(self, store: Snapshot, stages: tuple[str, ...]) -> list[str]:
        """Return this run's finished stages; raise StageOrderError unless they include `stages`."""
        progress = store.marks.get("rebuild", {})
        finished_stages = (
            progress["finished"] if progress.get("run") == self._identity() else []
        )
        for stage in stages:
            if stage not in finished_stages:
                raise StageOrderError(f"the {stage} stage has not finished yet")
        return finished_stages
