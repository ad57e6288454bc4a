"""Entry points that run the models on the tables in an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxshelf.clock import SNAPSHOT_TIME, days_ahead
from rxshelf.models import accuracy, clusters, discontinuation, forecast, prices
from rxshelf.sources.dataset import Dataset


def demand_forecast_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest the last four weeks, returning forecast, flat-average baseline and actual units."""
    data = Dataset(spark, data_dir)
    return forecast.demand_forecast_model(data.sales, data.medicines, as_of)


def upcoming_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast units for each medicine with sales over the four weeks following `as_of`."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_demand(data.sales, data.medicines, days_ahead(as_of, 1))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return forecast errors for each of the last three periods to assess model reliability."""
    data = Dataset(spark, data_dir)
    return accuracy.forecast_accuracy(data.sales, data.medicines, as_of)


def seasonal_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regularly sold medicines into five seasonal clusters for shared restock schedules."""
    return clusters.seasonal_demand_clusters(Dataset(spark, data_dir).sales)


def missing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every medicine so that unpriced stock can be valued."""
    return prices.missing_price_model(Dataset(spark, data_dir).medicines)


def estimated_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's stock value, including unpriced stock at estimated prices."""
    data = Dataset(spark, data_dir)
    return prices.estimated_stock_value(data.inventory, data.medicines)


def discontinuation_risk_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score each medicine's discontinuation risk to avoid buying future dead stock."""
    data = Dataset(spark, data_dir)
    return discontinuation.discontinuation_risk_model(data.medicines, data.sales, as_of)
