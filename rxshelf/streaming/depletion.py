"""Incremental tracking of each medicine's stock depletion from accepted sales."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.clock import today
from rxshelf.functions.dates import utc_date
from rxshelf.operators.joins import filter_by_keys, lookup_join
from rxshelf.operators.ordered import in_order, total
from rxshelf.scratch import materialize
from rxshelf.sources.partitioned import PartitionedTable, id_partition_expr
from rxshelf.sources.store import Snapshot, Transaction
from rxshelf.streaming.sales import ACCEPTED_SALES, SalesBatch
from rxshelf.streaming.winners import consolidate_changes

_ARRIVAL_ORDER = ["received_at", "message_id"]
_ARRIVAL_STRUCT_TYPE = "struct<received_at: timestamp, message_id: long>"

_DEPLETION_TABLE = PartitionedTable(
    "stock_depletion",
    "medicine_id long, reorder_level long, stock_left long, sales long,"
    f" low_at {_ARRIVAL_STRUCT_TYPE}, out_at {_ARRIVAL_STRUCT_TYPE}",
    part=id_partition_expr("medicine_id"),
)


@dataclass(frozen=True)
class StockDepletion:
    """Remaining stock per medicine, and the first sales that left it low and out of stock.

    Pass an instance to `start_sales_streams`. Stock is maintained as a running total across
    batches. A medicine's individual sales are sorted only when it crosses a threshold or a late
    change precedes a recorded crossing, and only from the batch's earliest change onward.
    """

    inventory: DataFrame
    as_of: datetime

    def seed(self, tx: Transaction) -> None:
        """Initialize the state of each stocked medicine with its total stock."""
        initial_state = self.inventory.groupBy("medicine_id").agg(
            F.sum("reorder_level").alias("reorder_level"),
            F.sum("stock_quantity").alias("stock_left"),
            F.lit(0).cast("long").alias("sales"),
            *(
                F.lit(None).cast(_ARRIVAL_STRUCT_TYPE).alias(name)
                for name in ("low_at", "out_at")
            ),
        )
        _DEPLETION_TABLE.create(tx, initial_state)

    def update(self, tx: Transaction, batch: SalesBatch) -> None:
        """Subtract the batch's sales and compute new or invalidated threshold crossings."""
        changes = self._after_snapshot(batch.changes)
        deltas = changes.groupBy("medicine_id").agg(
            F.sum(F.col("quantity_sold") * F.col("weight")).alias("units"),
            F.sum("weight").alias("count"),
            F.min(F.struct(*_ARRIVAL_ORDER)).alias("first_change"),
        )
        changed_keys = changes.select("medicine_id")
        state = _DEPLETION_TABLE.read(tx, changed_keys)
        conditions = _threshold_conditions(F.col("stock_left"))
        first_change = F.col("first_change")
        valid_crossings = {
            name: F.when(F.col(name) < first_change, F.col(name)) for name in conditions
        }
        updated_totals = {
            "stock_left": F.col("stock_left") - F.col("units"),
            "sales": F.col("sales") + F.col("count"),
        }
        stock = materialize(
            state.join(deltas, "medicine_id").withColumns(
                updated_totals | valid_crossings
            )
        )

        is_missing_crossing = F.greatest(
            *(F.isnull(name) & conditions[name] for name in conditions)
        )
        new_crossings = self._find_marks(tx, stock.where(is_missing_crossing))
        updated_state = stock.join(new_crossings, "medicine_id", "left").withColumns(
            {name: F.coalesce(name, F.col("found")[name]) for name in conditions}
        )
        _DEPLETION_TABLE.put(tx, stock.select("medicine_id"), updated_state)

    def read(self, store: Snapshot) -> DataFrame:
        """Return one row per stocked medicine with sales since the snapshot."""
        return (
            _DEPLETION_TABLE.read(store)
            .where(F.col("sales") > 0)
            .select(
                "medicine_id",
                "stock_left",
                F.col("low_at.message_id").alias("low_message_id"),
                F.col("out_at.message_id").alias("out_message_id"),
            )
        )

    def _after_snapshot(self, sales: DataFrame) -> DataFrame:
        return sales.where(F.col("sale_date") > today(self.as_of))

    def _find_marks(self, store: Snapshot, stock: DataFrame) -> DataFrame:
        """Find the first sale to reach each threshold, working backward from current stock."""
        start_date = stock.agg(utc_date(F.min("first_change.received_at"))).first()[0]
        partitions = [
            part
            for part in store.parts(ACCEPTED_SALES.name)
            if start_date and part >= str(start_date)
        ]
        changes = self._after_snapshot(store.read(ACCEPTED_SALES.name, partitions))
        changes = filter_by_keys(changes, stock.select("medicine_id"))
        sales = lookup_join(
            consolidate_changes(
                changes.select(
                    "medicine_id", "quantity_sold", *_ARRIVAL_ORDER, "weight"
                )
            ),
            stock.select("medicine_id", "stock_left", "reorder_level", "first_change"),
            "medicine_id",
        ).where(F.struct(*_ARRIVAL_ORDER) >= F.col("first_change"))
        ordered_sales = in_order(sales, ["medicine_id"], _ARRIVAL_ORDER).after(
            later=total("quantity_sold")
        )
        stock_after_sale = F.col("stock_left") + F.col("later")
        first_crossings = [
            F.min(F.when(condition, F.struct(*_ARRIVAL_ORDER))).alias(name)
            for name, condition in _threshold_conditions(stock_after_sale).items()
        ]
        return ordered_sales.rows.groupBy("medicine_id").agg(
            F.struct(*first_crossings).alias("found")
        )


def _threshold_conditions(stock: Column) -> dict[str, Column]:
    return {"low_at": stock < F.col("reorder_level"), "out_at": stock <= 0}
