"""Medicine search and profiles, with stock, sales and offer metrics."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.demand.totals import aggregate_with_selling_days
from rxshelf.functions.amounts import sum_if
from rxshelf.functions.shelf import is_usable
from rxshelf.operators.joins import get_broadcast_limit, measure_bytes
from rxshelf.operators.selection import sum_by
from rxshelf.schemas import Tables
from rxshelf.scratch import materialize
from rxshelf.sources.views import run_sql

_MATCHES_SQL = """
    SELECT medicine_id, name, manufacturer_name
    FROM medicines
    WHERE contains(translate(name, :upper, :lower), translate(:name, :upper, :lower))
      AND contains(
          translate(manufacturer_name, :upper, :lower), translate(:manufacturer, :upper, :lower)
      )
"""

_ACTIVITY_SQL = """
    SELECT medicine_id, stock_quantity AS stock_units, 0L AS units_sold, 0L AS offers FROM inventory
    UNION ALL SELECT medicine_id, 0L, quantity_sold, 0L FROM sales_transactions
    UNION ALL SELECT medicine_id, 0L, 0L, 1L FROM suppliers
"""


def search_catalog(tables: Tables, name: str, manufacturer: str) -> DataFrame:
    """Find medicines by name and manufacturer substring, ignoring ASCII case.

    Matches are materialized first. If their ids are small enough to broadcast, a semi join
    filters the activity rows before aggregation.
    """
    case_params = {"upper": ascii_uppercase, "lower": ascii_lowercase}
    search_params = {"name": name, "manufacturer": manufacturer}
    matches = materialize(run_sql(tables, _MATCHES_SQL, **search_params, **case_params))
    activity = run_sql(tables, _ACTIVITY_SQL)
    ids = matches.select("medicine_id")
    if measure_bytes(ids) <= get_broadcast_limit(ids.sparkSession):
        activity = activity.join(F.broadcast(ids), "medicine_id", "left_semi")
    return matches.join(sum_by(activity, "medicine_id"), "medicine_id", "left").fillna(
        0
    )


def medicine_profiles(tables: Tables, as_of: datetime) -> DataFrame:
    """Return one wide row per catalog medicine with its stock, demand and supply metrics."""
    in_stock = F.col("stock_quantity") > 0
    stock = (
        tables.inventory.where(in_stock)
        .groupBy("medicine_id")
        .agg(
            F.sum("stock_quantity").alias("stock_units"),
            F.count_distinct("warehouse_location").alias("warehouses"),
            F.min(F.when(is_usable(as_of), F.col("expiry_date"))).alias(
                "next_expiry_date"
            ),
        )
    )
    is_recent = F.col("sale_date") >= clock.days_ago(as_of, clock.RECENT_DAYS)
    demand = aggregate_with_selling_days(
        tables.sales,
        units_sold=F.sum("quantity_sold"),
        units_90d=sum_if(is_recent, "quantity_sold"),
    )
    supply = tables.suppliers.groupBy("medicine_id").agg(
        F.count_distinct("supplier_name").alias("supplier_count"),
        F.min("unit_cost").alias("min_unit_cost"),
        F.min("lead_time_days").alias("min_lead_time_days"),
    )
    profiles = tables.medicines.select("medicine_id", "name")
    for metrics in (stock, demand, supply):
        profiles = profiles.join(metrics, "medicine_id", "left")
    count_columns = ["stock_units", "warehouses", *demand.columns[1:], "supplier_count"]
    return profiles.fillna(0, count_columns)
