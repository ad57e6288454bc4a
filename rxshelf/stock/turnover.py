"""Stock ageing, inventory turnover and margin return metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.demand.totals import filter_history_window, units_sold
from rxshelf.functions.money import Money, value_of
from rxshelf.procurement.offers import lowest_cost
from rxshelf.schemas import Tables
from rxshelf.stock.value import stock_units, stock_value

# Inclusive upper bound of each age band, in days since the last restock.
AGE_BAND_LIMITS = {"0-30 days": 30, "31-60 days": 60, "61-90 days": 90}
OLDEST_BAND = "over 90 days"


def stock_ageing(
    inventory: DataFrame, medicines: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate stock by warehouse and age band, based on days since the last restock.

    Rows with no restock date fall in the `unknown` band. `value_share` is the band's fraction of
    the warehouse's stock value. Null prices are treated as 0.
    """
    age_days = F.datediff(F.lit(clock.today(as_of)), "last_restocked_date")
    band = F.when(age_days.isNull(), "unknown")
    for label, max_days in AGE_BAND_LIMITS.items():
        band = band.when(age_days <= max_days, label)
    band_value = Money.held_in("value")
    warehouse_window = Window.partitionBy("warehouse_location")
    warehouse_value = band_value.each(
        lambda component: F.sum(component).over(warehouse_window)
    )
    return (
        inventory.where(F.col("stock_quantity") > 0)
        .join(medicines, "medicine_id")
        .groupBy("warehouse_location", band.otherwise(OLDEST_BAND).alias("age_band"))
        .agg(
            F.count("*").alias("stock_rows"),
            F.sum("stock_quantity").alias("stock_units"),
            stock_value().total().as_column().alias("value"),
        )
        .withColumn("stock_value_inr", band_value.rupees())
        .withColumn("value_share", band_value.share_of(warehouse_value))
        .drop("value")
    )


def inventory_turnover(
    tables: Tables, as_of: datetime, history_days: int = clock.HISTORY_DAYS
) -> DataFrame:
    """Compute inventory turnover and margin return per manufacturer over the history window.

    Stock and sales are valued at the lowest supplier cost, so medicines without an offer are
    excluded. `turns` is the cost of goods sold divided by the stock cost. `margin_return` is the
    margin at list price per rupee of stock cost; unpriced medicines contribute no margin. Both are
    null when there is no stock.
    """
    sales_totals = units_sold(filter_history_window(tables.sales, as_of, history_days))
    stock_cost = value_of("stock_units", "unit_cost").total()
    cost_of_goods_sold = value_of("quantity_sold", "unit_cost").total()
    margin = ((Money.of("price_inr") - Money.of("unit_cost")) * "quantity_sold").total()
    return (
        tables.medicines.join(lowest_cost(tables.suppliers), "medicine_id")
        .join(stock_units(tables.inventory), "medicine_id", "left")
        .join(sales_totals, "medicine_id", "left")
        .groupBy("manufacturer_name")
        .agg(
            F.count("*").alias("medicines"),
            stock_cost.rupees().alias("stock_cost_inr"),
            cost_of_goods_sold.rupees().alias("sold_cost_inr"),
            cost_of_goods_sold.share_of(stock_cost).alias("turns"),
            margin.share_of(stock_cost).alias("margin_return"),
        )
    )
