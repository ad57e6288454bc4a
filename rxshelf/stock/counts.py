"""Stock movement analysis based on the stock counts received since the snapshot."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.clock import today
from rxshelf.demand.revenue import abc_classes
from rxshelf.functions.amounts import zero_if_null
from rxshelf.functions.dates import utc_date
from rxshelf.functions.money import Money, value_of
from rxshelf.functions.shelf import is_low
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.ordered import running_max, in_order
from rxshelf.operators.selection import last_per_key, union_all
from rxshelf.quality.feeds import accepted_sales, valid_counts
from rxshelf.scratch import materialize
from rxshelf.stock.value import stock_value

# Days between cycle counts of an inventory row, by the medicine's ABC class.
COUNT_INTERVAL_DAYS = {"A": 7, "B": 30, "C": 90}

_COUNT_ORDER = ["counted_at", "message_id"]


def daily_stock_position(
    stock_feed: DataFrame, inventory: DataFrame, medicines: DataFrame
) -> DataFrame:
    """Return each warehouse's closing stock for every UTC date on which a count affected it.

    Uses a running sum of deltas to avoid materializing daily snapshots. Each version of an
    inventory row is added to its warehouse on its count date and subtracted when superseded.
    """
    counts = valid_counts(stock_feed, medicines).withColumn(
        "since", utc_date("counted_at")
    )
    closing_counts = last_per_key(counts, ["inventory_id", "since"], _COUNT_ORDER)
    # Snapshot rows have a null date, so they sort before all counts.
    valid_until = F.lead("since").over(
        Window.partitionBy("inventory_id").orderBy("since")
    )
    versions = union_all([closing_counts, inventory]).join(medicines, "medicine_id")
    versions = versions.withColumn("until", valid_until)

    sign = F.col("sign")
    signs = F.when(F.isnull("until"), F.lit([1])).otherwise(F.lit([1, -1]))
    stock_date = (
        F.when(sign > 0, F.col("since")).otherwise(F.col("until")).alias("stock_date")
    )
    metrics = {
        "stock_rows": F.lit(1),
        "low_rows": is_low().cast("int"),
        "stock_units": F.col("stock_quantity"),
        "exact": zero_if_null(stock_value().exact),
        "excess": zero_if_null(stock_value().excess),
    }
    deltas = (
        versions.withColumn("sign", F.explode(signs))
        .groupBy("warehouse_location", stock_date)
        .agg(*(F.sum(metric * sign).alias(name) for name, metric in metrics.items()))
    )
    running_window = Window.partitionBy("warehouse_location").orderBy("stock_date")
    return (
        deltas.withColumns({name: F.sum(name).over(running_window) for name in metrics})
        .withColumn("stock_value_inr", Money(F.col("exact"), F.col("excess")).rupees())
        .drop("exact", "excess")
        .dropna(subset="stock_date")
    )


def stock_reconciliation(
    stock_feed: DataFrame,
    sales_feed: DataFrame,
    inventory: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Reconcile stock decreases against units sold for each counted medicine.

    Each count is compared with the previous count for the same inventory row and medicine, or with
    the snapshot row. Increases add to `units_received` and decreases to `units_gone`. Positive
    `unexplained_units` suggest shrinkage or unrecorded sales; negative, an unrecorded delivery.

    Sales are included from the day after `as_of` through the medicine's last count. Sales dated on
    the day of that count must have been received by the count time. Sales have no warehouse, so if
    a medicine has `uncounted_rows`, sales from those rows may mask a loss.
    """
    lot_key = ["inventory_id", "medicine_id"]
    quantity = F.col("stock_quantity")
    counts = (
        valid_counts(stock_feed, medicines)
        .select(*lot_key, *_COUNT_ORDER, quantity)
        .distinct()
    )
    # Snapshot rows have a null timestamp, so they sort before all counts.
    history = in_order(
        union_all([counts, inventory.select(*lot_key, quantity)]), lot_key, _COUNT_ORDER
    )
    with_previous = history.before(
        previous=running_max(F.struct(*_COUNT_ORDER, quantity))
    ).rows
    is_snapshot = F.isnull("counted_at")
    follows_snapshot = F.isnotnull("previous") & F.isnull("previous.counted_at")
    delta = F.when(~is_snapshot, quantity - zero_if_null("previous.stock_quantity"))
    movements = with_previous.groupBy("medicine_id").agg(
        F.count("counted_at").alias("counts"),
        F.max("counted_at").alias("last_counted_at"),
        F.sum(F.greatest(delta, F.lit(0))).alias("units_received"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("units_gone"),
        (F.count_if(is_snapshot) - F.count_if(follows_snapshot)).alias(
            "uncounted_rows"
        ),
    )
    movements = materialize(movements.where(F.col("counts") > 0))

    sales = accepted_sales(sales_feed, medicines).where(
        F.col("sale_date") > today(as_of)
    )
    sale_date = F.col("sale_date")
    last_count_date = utc_date("last_counted_at")
    is_within_cutoff = F.col("received_at") <= F.col("last_counted_at")
    sales_totals = (
        lookup_join(
            sales, movements.select("medicine_id", "last_counted_at"), "medicine_id"
        )
        .where(
            (sale_date < last_count_date)
            | ((sale_date == last_count_date) & is_within_cutoff)
        )
        .groupBy("medicine_id")
        .agg(F.sum("quantity_sold").alias("sold"))
    )
    unexplained_units = F.col("units_gone") - zero_if_null("sold")
    return (
        movements.join(sales_totals, "medicine_id", "left")
        .join(medicines, "medicine_id")
        .select(
            *movements.columns,
            zero_if_null("sold").alias("units_sold"),
            unexplained_units.alias("unexplained_units"),
            value_of(unexplained_units, "price_inr")
            .rupees()
            .alias("unexplained_value_inr"),
        )
    )


def cycle_count_plan(
    stock_feed: DataFrame,
    inventory: DataFrame,
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    intervals: Mapping[str, int] = COUNT_INTERVAL_DAYS,
) -> DataFrame:
    """Schedule each inventory row's next cycle count, prioritizing high-revenue medicines.

    `intervals` maps each ABC class to the days between counts. Medicines without revenue are
    class C, and rows whose latest stock is low use the class A interval. Rows with no count in the
    feed are treated as last counted at `as_of`.
    """
    latest_counts = last_per_key(
        valid_counts(stock_feed, medicines), ["inventory_id"], _COUNT_ORDER
    )
    current_stock = union_all(
        [latest_counts, inventory.join(latest_counts, "inventory_id", "left_anti")]
    )
    classes = abc_classes(sales, medicines).select("medicine_id", "abc_class")
    abc_class = F.coalesce("abc_class", F.lit("C"))
    interval_by_class = F.map_from_arrays(
        F.lit(list(intervals)), F.lit(list(intervals.values()))
    )
    interval = interval_by_class[F.when(is_low(), "A").otherwise(abc_class)]
    last_count_date = F.coalesce(utc_date("counted_at"), F.lit(today(as_of)))
    return lookup_join(current_stock, classes, "medicine_id", "left").select(
        "inventory_id",
        "medicine_id",
        "warehouse_location",
        abc_class.alias("abc_class"),
        last_count_date.alias("last_counted_on"),
        F.date_add(last_count_date, interval).alias("next_count_on"),
    )
