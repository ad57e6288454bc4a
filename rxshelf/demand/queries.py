"""Entry points that run the demand analyses on the tables in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.demand import (
    movers,
    patterns,
    revenue,
    similarity,
    sketches,
    spikes,
    totals,
    trends,
)
from rxshelf.sources.dataset import Dataset


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and transaction counts per medicine and sale date."""
    return totals.daily_sales(Dataset(spark, data_dir).sales)


def season_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per medicine and season."""
    return totals.season_sales(Dataset(spark, data_dir).sales)


def demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medicine's daily demand rate, as used by the reorder rule."""
    return totals.demand_rate(Dataset(spark, data_dir).sales)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 medicines by all-time units sold."""
    return totals.top_sellers(Dataset(spark, data_dir).sales, 10)


def top_fast_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 20 medicines by units sold in the last 90 days."""
    data = Dataset(spark, data_dir)
    return movers.top_fast_movers(data.sales, data.medicines, as_of)


def top_movers_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 10 fast movers as a bar chart series."""
    data = Dataset(spark, data_dir)
    return movers.top_movers_series(data.sales, data.medicines, as_of)


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 sellers' daily units with a rolling mean over 7 selling days."""
    data = Dataset(spark, data_dir)
    return movers.sales_velocity(data.sales, data.medicines)


def calendar_sales_velocity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return zero-filled daily units and a 7-calendar-day rolling mean per medicine with sales."""
    return movers.calendar_sales_velocity(Dataset(spark, data_dir).sales, as_of)


def fast_mover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fast-mover ranking at each month end, with each medicine's previous rank."""
    return movers.fast_mover_backfill(Dataset(spark, data_dir).sales)


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 spikes: days on which a medicine sold over twice its daily average."""
    data = Dataset(spark, data_dir)
    return spikes.sales_spikes(data.sales, data.medicines)


def trailing_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all runs of consecutive spike days using a trailing baseline, with no look-ahead."""
    return spikes.trailing_spike_episodes(Dataset(spark, data_dir).sales)


def ingredient_outbreak_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible outbreaks: weeks in which an ingredient sold over twice its recent average."""
    data = Dataset(spark, data_dir)
    return spikes.ingredient_outbreak_signal(data.sales, data.medicines)


def demand_trend_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fit a trend line per medicine to identify growing and declining demand."""
    return trends.demand_trend_fit(Dataset(spark, data_dir).sales, as_of)


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast daily demand per medicine with a method that also handles intermittent demand."""
    return trends.intermittent_demand_forecast(Dataset(spark, data_dir).sales, as_of)


def demand_shift_detection(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find each regularly sold medicine's largest demand change point to detect stale averages."""
    return trends.demand_shift_detection(Dataset(spark, data_dir).sales, as_of)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify medicines as A, B or C by revenue to prioritize inventory monitoring."""
    data = Dataset(spark, data_dir)
    return revenue.abc_classes(data.sales, data.medicines)


def manufacturer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's monthly units, revenue, margin and growth."""
    data = Dataset(spark, data_dir)
    return revenue.manufacturer_monthly_revenue(
        data.sales, data.medicines, data.suppliers
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Break down each manufacturer's latest quarter-over-quarter revenue change."""
    data = Dataset(spark, data_dir)
    return revenue.revenue_bridge(data.sales, data.medicines, as_of)


def revenue_at_listed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for each sale in the feed at the catalog price effective on its date."""
    data = Dataset(spark, data_dir)
    sales_feed = data.read("sales_feed")
    catalog_feed = data.read("catalog_feed")
    return revenue.revenue_at_listed_price(sales_feed, catalog_feed, data.medicines)


def approx_medicines_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct medicines sold per manufacturer and season."""
    data = Dataset(spark, data_dir)
    return sketches.approx_medicines_sold(data.sales, data.medicines)


def approx_daily_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand quantiles per month, for use in setting thresholds."""
    return sketches.approx_daily_demand_quantiles(Dataset(spark, data_dir).sales)


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medicines that account for roughly 0.5% or more of a season's units."""
    return sketches.approx_heavy_sellers(Dataset(spark, data_dir).sales)


def similar_demand_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regularly sold medicine's 5 nearest neighbours by demand, for joint restocking."""
    return similarity.similar_demand_neighbours(Dataset(spark, data_dir).sales)


def demand_pattern_classes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Classify medicines as smooth, intermittent, erratic or lumpy to select a forecast method."""
    return patterns.demand_pattern_classes(Dataset(spark, data_dir).sales, as_of)


def bulk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales far above the medicine's median quantity, which skew spikes and demand rates."""
    return patterns.bulk_orders(Dataset(spark, data_dir).sales)


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and units sold for each launch cohort of medicines."""
    return patterns.launch_cohorts(Dataset(spark, data_dir).sales)


def ingredient_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufacturer concentration per ingredient as an indicator of shortage risk."""
    data = Dataset(spark, data_dir)
    return patterns.ingredient_concentration(data.sales, data.medicines)
