"""Streaming demand reports for `start_sales_streams`. `sales` is the pre-stream sales history."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.demand.spikes import is_spike
from rxshelf.demand.totals import aggregate_with_selling_days
from rxshelf.functions.dates import month_key, month_start
from rxshelf.operators.joins import filter_by_keys
from rxshelf.operators.selection import sum_by, top_n, union_all
from rxshelf.scratch import materialize
from rxshelf.sources.changes import write_sorted
from rxshelf.sources.partitioned import (
    PartitionedTable,
    merge_totals,
    id_partition_expr,
)
from rxshelf.sources.store import Snapshot, Transaction
from rxshelf.streaming.sales import (
    SalesBatch,
    exclude_stored_transactions,
    aggregate_net_sales,
    save_stored_transaction_ids,
)
from rxshelf.streaming.winners import with_weight

_DAILY_KEY = ["sale_date", "medicine_id"]
_METRICS_SCHEMA = "units long, transactions long"
_DAILY_TOTALS_SCHEMA = f"sale_date date, medicine_id long, {_METRICS_SCHEMA}"


@dataclass(frozen=True)
class MonthlySales:
    """Units and transactions per month and season, across historical and streamed sales."""

    sales: DataFrame

    _TOTALS = "monthly_sales"

    def seed(self, tx: Transaction) -> None:
        """Initialize the monthly totals from historical sales."""
        save_stored_transaction_ids(tx, self.sales)
        tx.replace(self._TOTALS, self._per_month(with_weight(self.sales, 1)))

    def update(self, tx: Transaction, batch: SalesBatch) -> None:
        """Merge the batch's changes into the totals, excluding historical transactions."""
        deltas = self._per_month(exclude_stored_transactions(tx, batch.changes))
        tx.replace(
            self._TOTALS,
            merge_totals(tx.read(self._TOTALS), deltas, ["month", "season"]),
        )

    def read(self, store: Snapshot) -> DataFrame:
        """Return one row per month and season with sales."""
        totals = store.read(self._TOTALS).withColumn("month", month_key("month"))
        return totals.withColumnRenamed("units", "units_sold")

    def _per_month(self, sales: DataFrame) -> DataFrame:
        return aggregate_net_sales(
            sales, month_start("sale_date").alias("month"), "season"
        )


@dataclass(frozen=True)
class FastMovers:
    """Best sellers over a sliding window starting `days` days before the latest message's date.

    Totals are maintained per medicine. When the window advances, only the dates that leave it are
    reread and subtracted. All totals are re-ranked only if a top seller's units decreased.
    """

    sales: DataFrame
    medicines: DataFrame
    as_of: datetime
    days: int = clock.RECENT_DAYS
    limit: int = 20

    _NEW_DAYS = PartitionedTable(
        "fast_mover_new_days", _DAILY_TOTALS_SCHEMA, part="sale_date"
    )
    _TOTALS = PartitionedTable(
        "fast_mover_totals",
        f"medicine_id long, {_METRICS_SCHEMA}",
        part=id_partition_expr("medicine_id"),
    )
    _LIST = "fast_movers"
    _TODAY = "fast_movers_today"

    def seed(self, tx: Transaction) -> None:
        """Initialize the totals and ranking from historical sales in the window at `as_of`."""
        save_stored_transaction_ids(tx, self.sales)
        self._NEW_DAYS.create(tx)
        self._TOTALS.create(
            tx, self._stored_totals(F.col("sale_date") >= self._start(tx))
        )
        self._rank(tx, self._TOTALS.read(tx))

    def update(self, tx: Transaction, batch: SalesBatch) -> None:
        """Slide the window, add the batch's new sales and update the ranking."""
        old_start = self._start(tx)
        if latest_date := batch.arrivals.agg(F.max("received_on")).first()[0]:
            tx.marks[self._TODAY] = latest_date.isoformat()
        new_start = self._start(tx)
        window_deltas = (
            [self._crossing(tx, old_start, new_start)] if new_start != old_start else []
        )
        new_sales = exclude_stored_transactions(
            tx, batch.changes.where(F.col("sale_date") >= new_start)
        )
        daily_deltas = self._NEW_DAYS.add(
            tx, aggregate_net_sales(new_sales, *_DAILY_KEY), _DAILY_KEY
        )
        deltas = sum_by(
            union_all([daily_deltas, *window_deltas]).drop("sale_date"), "medicine_id"
        )
        applied_deltas = self._TOTALS.add(tx, deltas, ["medicine_id"])

        top_ids = tx.read(self._LIST).select("medicine_id")
        if (
            applied_deltas.where(F.col("units") < 0)
            .join(F.broadcast(top_ids), "medicine_id")
            .isEmpty()
        ):
            self._rank(
                tx,
                self._TOTALS.read(
                    tx, top_ids.union(applied_deltas.select("medicine_id"))
                ),
            )
        else:
            self._rank(tx, self._TOTALS.read(tx))

    def read(self, store: Snapshot) -> DataFrame:
        """Return the top sellers in descending order of units sold."""
        return store.read(self._LIST).orderBy(F.desc("total_sold"), "medicine_id")

    def _start(self, store: Snapshot) -> date:
        reference_date = store.marks.get(
            self._TODAY, clock.today(self.as_of).isoformat()
        )
        return date.fromisoformat(reference_date) - timedelta(days=self.days)

    def _stored_totals(self, date_filter: Column) -> DataFrame:
        totals = aggregate_net_sales(
            with_weight(self.sales.where(date_filter), 1), "medicine_id"
        )
        return totals.join(self.medicines, "medicine_id", "left_semi")

    def _crossing(self, store: Snapshot, old_start: date, new_start: date) -> DataFrame:
        """Return deltas for sales leaving the window, or entering if the feed predates `as_of`."""
        start, end = sorted([new_start, old_start])
        partitions = [
            part
            for part in store.parts(self._NEW_DAYS.name)
            if str(start) <= part < str(end)
        ]
        historical_totals = self._stored_totals(
            (F.col("sale_date") >= start) & (F.col("sale_date") < end)
        )
        sign = -1 if new_start > old_start else 1
        return union_all(
            [historical_totals, store.read(self._NEW_DAYS.name, partitions)]
        ).withColumns({name: F.col(name) * sign for name in ("units", "transactions")})

    def _rank(self, tx: Transaction, totals: DataFrame) -> None:
        top_sellers = materialize(
            top_n(totals, self.limit, F.desc("units"), "medicine_id")
        )
        medicines = filter_by_keys(self.medicines, top_sellers.select("medicine_id"))
        ranking = medicines.join(F.broadcast(top_sellers), "medicine_id").select(
            "medicine_id",
            "name",
            F.col("units").alias("total_sold"),
            F.col("transactions").alias("n_transactions"),
        )
        tx.replace(self._LIST, ranking)


@dataclass(frozen=True)
class SpikeAlerts:
    """Alerts per medicine and day after `as_of` when sales exceed `factor` times the baseline."""

    sales: DataFrame
    as_of: datetime
    factor: float = 2

    _USUAL = "spike_baselines"
    _DAYS = PartitionedTable("spike_days", _DAILY_TOTALS_SCHEMA, part="sale_date")
    _ALERTS = PartitionedTable(
        "spike_alerts",
        "medicine_id long, sale_date date, day_qty long, daily_avg double, spike_multiplier double",
        part="sale_date",
    )

    def seed(self, tx: Transaction) -> None:
        """Initialize each medicine's fixed baseline: historical average units per selling day."""
        self._DAYS.create(tx)
        self._ALERTS.create(tx)
        baselines = aggregate_with_selling_days(
            self.sales, usual_units=F.sum("quantity_sold")
        )
        write_sorted(tx, self._USUAL, baselines)

    def update(self, tx: Transaction, batch: SalesBatch) -> None:
        """Upsert or delete alerts for the medicines and dates that changed."""
        new_sales = batch.changes.where(F.col("sale_date") > clock.today(self.as_of))
        changed_keys = self._DAYS.add(
            tx, aggregate_net_sales(new_sales, *_DAILY_KEY), _DAILY_KEY
        ).select(_DAILY_KEY)
        units = F.col("units")
        baseline_units = F.col("usual_units")
        selling_days = F.col("selling_days")
        alerts = (
            self._DAYS.read(tx, changed_keys)
            .join(
                filter_by_keys(
                    tx.read(self._USUAL), changed_keys.select("medicine_id")
                ),
                "medicine_id",
            )
            .where(is_spike(units, baseline_units, selling_days, self.factor))
            .select(
                *_DAILY_KEY,
                units.alias("day_qty"),
                (baseline_units / selling_days).alias("daily_avg"),
                (units * selling_days / baseline_units).alias("spike_multiplier"),
            )
        )
        self._ALERTS.put(tx, changed_keys, alerts)

    def read(self, store: Snapshot) -> DataFrame:
        """Return the open alerts."""
        return self._ALERTS.read(store)
