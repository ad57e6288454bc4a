"""Demand forecasting for each medicine over the coming weeks.

A forecast is the product of four estimates from the sales history: a seasonal index, the recent
deseasonalized sales rate, the average units per sale, and the probability that the medicine is
still selling. One year of one medicine's sales is too little to estimate seasonality, so its index
is shrunk towards the pooled index of all medicines with the same main ingredient.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.functions.amounts import zero_if_null, sum_if
from rxshelf.functions.dates import (
    SEASON_MONTHS,
    SEASONS,
    clip_to_range,
    split_by_season,
)
from rxshelf.functions.text import ingredient_of
from rxshelf.operators.joins import lookup_join
from rxshelf.scratch import materialize

# Exponential decay factor for the recent sales rate, with a 60-day half-life.
_DAILY_DECAY = 0.5 ** (1 / 60)

# Weight of the prior in a seasonal index, as a pseudo-count of sales.
_PRIOR_SALES = 10

# Upper bound, in sales, on one medicine's weight in its ingredient's pooled index.
_MAX_POOLED_SALES = 200

# A first sale more than this many average sale intervals into the history is treated as a launch.
_LAUNCH_GAPS = 4

# Prior odds that a medicine has stopped selling, before accounting for time since its last sale.
_STOPPED_ODDS = 0.02


def forecast_demand(
    sales: DataFrame,
    medicines: DataFrame,
    origin: date,
    horizon_days: int = 28,
    history_days: int = clock.HISTORY_DAYS,
) -> DataFrame:
    """Return each medicine's `forecast_units` for the `horizon_days` starting at `origin`.

    Only sales in the `history_days` before `origin` are used. Medicines with no sales in that
    window are omitted.
    """
    first_day = origin - timedelta(history_days)
    season_ranges = split_by_season(first_day, history_days)
    ingredient = ingredient_of("short_composition1").alias("ingredient")
    ingredients = medicines.select("medicine_id", ingredient)
    sales_stats = _aggregate_sales_history(sales, first_day, history_days).join(
        ingredients, "medicine_id"
    )
    with_index = _with_seasonal_index(
        materialize(sales_stats), season_ranges, history_days
    )

    def sum_weights_before(day: Column) -> Column:
        return F.pow(F.lit(_DAILY_DECAY), history_days - day) / (1 - _DAILY_DECAY)

    index = F.col("index")
    launch = F.col("launch")
    last_sale = F.col("last_sale")
    recent_exposure = sum(
        index[season]
        * (
            sum_weights_before(F.lit(days.stop))
            - sum_weights_before(clip_to_range(launch, days))
        )
        for season, days in season_ranges
    )
    horizon_exposure = sum(
        index[season] * len(days)
        for season, days in split_by_season(origin, horizon_days)
    )
    latest_season = season_ranges[-1][0]
    sales_rate = F.col("sales") / (last_sale - launch + 1) * index[latest_season]
    p_no_sales_if_active = F.exp(-sales_rate * (history_days - 1 - last_sale))
    p_active = p_no_sales_if_active / (p_no_sales_if_active + _STOPPED_ODDS)
    units = (
        F.col("recent_sales")
        / recent_exposure
        * horizon_exposure
        * F.col("sale_size")
        * p_active
    )
    return with_index.select("medicine_id", units.alias("forecast_units"))


def demand_forecast_model(
    sales: DataFrame,
    medicines: DataFrame,
    as_of: datetime,
    horizon_days: int = 28,
    history_days: int = clock.HISTORY_DAYS,
) -> DataFrame:
    """Backtest the forecast on the `horizon_days` ending at `as_of`, training on earlier sales.

    Each row also has actual units sold and the flat-average baseline that reorder quantities assume.
    """
    origin = clock.days_ago(as_of, horizon_days - 1)
    training_days = history_days - horizon_days
    sale_date = F.col("sale_date")
    is_training = (sale_date >= origin - timedelta(training_days)) & (
        sale_date < origin
    )
    baseline = sum_if(is_training, "quantity_sold") * horizon_days / training_days
    outcomes = sales.groupBy("medicine_id").agg(
        F.min(sale_date).alias("first_sale"),
        baseline.alias("baseline_units"),
        sum_if(sale_date.between(origin, clock.today(as_of)), "quantity_sold").alias(
            "actual_units"
        ),
    )
    forecasts = forecast_demand(sales, medicines, origin, horizon_days, training_days)
    return (
        outcomes.where(F.col("first_sale") < origin)
        .join(medicines.select("medicine_id"), "medicine_id")
        .join(forecasts, "medicine_id", "left")
        .select(
            "medicine_id",
            zero_if_null("forecast_units").alias("forecast_units"),
            "baseline_units",
            "actual_units",
        )
    )


def _aggregate_sales_history(
    sales: DataFrame, first_day: date, history_days: int
) -> DataFrame:
    """Aggregate sales into per-medicine model features, with days as offsets from `first_day`."""
    day = F.datediff("sale_date", F.lit(first_day))
    month = F.month("sale_date")
    first_sale = F.min(day)
    avg_interval = (history_days - first_sale) / F.count("*")
    launch = F.when(
        first_sale > avg_interval * _LAUNCH_GAPS, first_sale - avg_interval
    ).otherwise(0.0)
    return (
        sales.where(
            F.col("sale_date").between(
                first_day, first_day + timedelta(history_days - 1)
            )
        )
        .groupBy("medicine_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum(F.pow(F.lit(_DAILY_DECAY), history_days - 1 - day)).alias(
                "recent_sales"
            ),
            F.avg("quantity_sold").alias("sale_size"),
            launch.alias("launch"),
            F.max(day).alias("last_sale"),
            *(
                F.count_if(month.isin(*SEASON_MONTHS[season])).alias(season)
                for season in SEASONS
            ),
        )
    )


def _with_seasonal_index(
    sales_stats: DataFrame, season_ranges: list[tuple[str, range]], history_days: int
) -> DataFrame:
    """Add an `index` struct with each season's smoothed ratio of observed to flat-demand sales."""
    launch = F.col("launch")
    flat_sales = dict.fromkeys(SEASONS, F.lit(0.0))
    for season, days in season_ranges:
        flat_sales[season] += (
            (days.stop - clip_to_range(launch, days))
            * F.col("sales")
            / (history_days - launch)
        )

    def shrink_ratio(observed: Column, expected: Column, prior: Column | int) -> Column:
        return (observed + prior * _PRIOR_SALES) / (expected + _PRIOR_SALES)

    weight = 1 / (1 + F.col("sales") / _MAX_POOLED_SALES)
    pooled_indices = [
        shrink_ratio(F.sum(F.col(s) * weight), F.sum(flat_sales[s] * weight), 1).alias(
            s
        )
        for s in SEASONS
    ]
    ingredients = sales_stats.groupBy("ingredient").agg(
        F.struct(*pooled_indices).alias("index")
    )
    medicine_indices = [
        shrink_ratio(F.col(s), flat_sales[s], F.col("index")[s]).alias(s)
        for s in SEASONS
    ]
    return lookup_join(sales_stats, ingredients, "ingredient").withColumn(
        "index", F.struct(*medicine_indices)
    )
