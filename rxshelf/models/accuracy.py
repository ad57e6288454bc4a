"""Backtesting of the demand forecast against a flat-average baseline across seasons."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.models.forecast import demand_forecast_model
from rxshelf.operators.parallel import map_concurrently
from rxshelf.operators.selection import union_all

# Exclusive upper bounds on baseline daily units for slow and steady medicines; the rest are fast.
_SLOW_UNITS, _STEADY_UNITS = 1, 10


def forecast_accuracy(
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    periods: int = 3,
    horizon_days: int = 28,
    history_days: int = clock.HISTORY_DAYS,
) -> DataFrame:
    """Backtest the forecast on each of the last `periods`, training only on earlier sales.

    Returns one row per `period_start` and `pace` (sales velocity). Errors are WAPE: total absolute
    error divided by units sold. `bias` uses signed errors, so a positive value is an over-forecast.
    """
    if not 0 < periods * horizon_days < history_days:
        raise ValueError(
            f"{periods} periods of {horizon_days} days don't fit into the history"
        )

    def backtest_period(days_back: int) -> DataFrame:
        period_end = as_of - timedelta(days_back)
        forecasts = demand_forecast_model(
            sales, medicines, period_end, horizon_days, history_days - days_back
        )
        return forecasts.withColumn(
            "period_start", F.lit(clock.days_ago(period_end, horizon_days - 1))
        )

    def normalize_error(error: Column) -> Column:
        return F.try_divide(F.sum(error), F.sum("actual_units"))

    backtests = map_concurrently(
        sales.sparkSession,
        range(0, periods * horizon_days, horizon_days),
        backtest_period,
    )
    baseline = F.col("baseline_units")
    actual = F.col("actual_units")
    velocity_class = (
        F.when(baseline < _SLOW_UNITS * horizon_days, "slow")
        .when(baseline < _STEADY_UNITS * horizon_days, "steady")
        .otherwise("fast")
    )
    return (
        union_all(backtests.values())
        .groupBy("period_start", velocity_class.alias("pace"))
        .agg(
            F.count("*").alias("medicines"),
            F.sum(actual).alias("units_sold"),
            normalize_error(F.abs(F.col("forecast_units") - actual)).alias(
                "forecast_error"
            ),
            normalize_error(F.abs(baseline - actual)).alias("baseline_error"),
            normalize_error(F.col("forecast_units") - actual).alias("bias"),
        )
    )
