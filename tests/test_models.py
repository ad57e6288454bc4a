"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxshelf.models.accuracy import forecast_accuracy
from rxshelf.models.additive import is_test_row
from rxshelf.models.clusters import seasonal_demand_clusters
from rxshelf.models.discontinuation import discontinuation_risk_model
from rxshelf.models.forecast import demand_forecast_model, forecast_demand
from rxshelf.models.prices import estimated_stock_value, missing_price_model
from rxshelf.sources.dataset import Dataset
from tests.support import NOW, assert_same_rows, day, run_duckdb_query, values


@pytest.fixture
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_forecast_outperforms_mean_baseline(sample):
    scored = demand_forecast_model(sample.sales, sample.medicines, NOW).toPandas()
    errors = (
        scored[["forecast_units", "baseline_units"]]
        .sub(scored.actual_units, axis=0)
        .abs()
    )
    assert len(scored) >= 500
    assert errors.forecast_units.sum() <= 0.85 * errors.baseline_units.sum()


def test_holdout_period_does_not_leak_into_forecast(awkward):
    scored = demand_forecast_model(awkward.sales, awkward.medicines, NOW)
    sql = """
        SELECT medicine_id,
               sum(if(sale_date BETWEEN '2025-05-25' AND '2026-04-26', quantity_sold, 0))
                   * 28 / 337,
               sum(if(sale_date BETWEEN '2026-04-27' AND '2026-05-24', quantity_sold, 0))::BIGINT
        FROM sales_transactions GROUP BY ALL HAVING min(sale_date) < '2026-04-27'
    """
    assert_same_rows(
        scored.drop("forecast_units"), run_duckdb_query(awkward.folder, sql)
    )
    assert all(0 <= units < np.inf for units in values(scored, "forecast_units"))
    train_sales = awkward.sales.where(F.col("sale_date") < day(-27))
    rescored = demand_forecast_model(train_sales, awkward.medicines, NOW)
    assert_same_rows(scored.drop("actual_units"), rescored.drop("actual_units"))


def test_accuracy_report_forecasts_each_period_from_prior_sales_only(awkward):
    report = forecast_accuracy(
        awkward.sales, awkward.medicines, NOW, periods=2
    ).toPandas()
    assert set(report.period_start) == {day(-27), day(-55)}
    sales = awkward.sales.toPandas()
    for start, group in report.groupby("period_start"):
        history = awkward.sales.where(F.col("sale_date") < start)
        days = (start - day(-364)).days
        forecasts = dict(
            values(forecast_demand(history, awkward.medicines, start, 28, days))
        )
        period_sales = sales[sales.sale_date.between(start, start + timedelta(27))]
        actuals = period_sales.groupby("medicine_id").quantity_sold.sum().to_dict()
        medicine_ids = set(sales[sales.sale_date < start].medicine_id)
        errors = np.array(
            [forecasts.get(key, 0) - actuals.get(key, 0) for key in medicine_ids]
        )
        assert group.medicines.sum() == len(medicine_ids)
        assert (group.forecast_error * group.units_sold).sum() == pytest.approx(
            abs(errors).sum()
        )
        assert (group.bias * group.units_sold).sum() == pytest.approx(errors.sum())


def test_accuracy_report_raises_on_insufficient_history(awkward):
    with pytest.raises(ValueError, match="14 periods"):
        forecast_accuracy(awkward.sales, awkward.medicines, NOW, periods=14)


def test_forecast_adapts_to_product_launches_and_stopped_sales(given):
    sale_ages_by_medicine = {1: range(365), 2: range(40), 3: range(60, 365)}
    sales = [
        {"medicine_id": medicine_id, "quantity_sold": 3, "sale_date": day(-age)}
        for medicine_id, ages in sale_ages_by_medicine.items()
        for age in ages
    ]
    medicines = [{"short_composition1": ingredient} for ingredient in "ABC"]
    data = given(medicines=medicines, sales_transactions=sales)
    forecasts = dict(values(forecast_demand(data.sales, data.medicines, origin=day(1))))
    assert forecasts == pytest.approx({1: 84, 2: 84, 3: 0}, abs=3)


def test_price_model_halves_median_baseline_error(sample):
    scored = missing_price_model(sample.medicines).toPandas()
    train, test = (scored[scored.data_split == split] for split in ("train", "test"))
    assert len(test) >= 200
    error = np.log(test.estimated_price_inr / test.price_inr).abs().mean()
    assert (
        error <= 0.45 * np.log(train.price_inr.median() / test.price_inr).abs().mean()
    )


def test_only_training_prices_affect_price_estimates(awkward):
    price = F.col("price_inr")
    perturbed = awkward.medicines.withColumn(
        "price_inr", F.when(is_test_row() | (price <= 0), price * 1000).otherwise(price)
    )
    scored = missing_price_model(awkward.medicines).drop("price_inr")
    assert_same_rows(scored, missing_price_model(perturbed).drop("price_inr"))
    assert scored.count() == awkward.medicines.count()
    assert all(
        0 < estimate < np.inf for estimate in values(scored, "estimated_price_inr")
    )


def test_unpriced_stock_is_valued_at_imputed_price(given):
    data = given(
        medicines=[{}, {}, {"price_inr": None}, {"price_inr": 0.0}],
        inventory=[{}, {"medicine_id": 3, "stock_quantity": 7}, {"medicine_id": 4}],
    )
    valuation = estimated_stock_value(data.inventory, data.medicines)
    assert values(valuation) == [("North", 1000, 107, 1070, 2070)]


def test_empty_training_set_yields_null_price_and_neutral_risk(given):
    data = given(medicines=[{"medicine_id": 5}, {"medicine_id": 10, "price_inr": 0.0}])
    assert sorted(values(missing_price_model(data.medicines))) == [
        (5, "test", 10, None),
        (10, "unpriced", 0, None),
    ]
    risks = discontinuation_risk_model(data.medicines, data.sales, NOW)
    assert values(risks, "risk_score") == [0.5, 0.5]


def test_discontinuation_model_meets_minimum_auc(sample):
    scored = discontinuation_risk_model(sample.medicines, sample.sales, NOW).toPandas()
    test = scored[scored.data_split == "test"]
    pos, neg = (
        test.risk_score[test.is_discontinued == label].values for label in (True, False)
    )
    assert min(len(pos), len(neg)) >= 30
    assert (np.sign(pos[:, None] - neg).mean() + 1) / 2 >= 0.7


def test_only_training_labels_affect_risk_scores(awkward, strained):
    flipped = awkward.medicines.withColumn(
        "is_discontinued", F.col("is_discontinued") != is_test_row()
    )
    scored, rescored = (
        discontinuation_risk_model(medicines, awkward.sales, NOW).drop(
            "is_discontinued"
        )
        for medicines in (awkward.medicines, flipped)
    )
    assert_same_rows(scored, rescored)
    assert all(0 <= risk <= 1 for risk in values(scored, "risk_score"))


def test_clusters_are_compact_and_assigned_by_nearest_centroid(sample):
    clustered = seasonal_demand_clusters(sample.sales)
    shares = [
        f"sum(if(season = '{season}', quantity_sold, 0)) / sum(quantity_sold) AS {season}"
        for season in ("Winter", "Spring", "Summer", "Monsoon")
    ]
    sql = (
        f"SELECT medicine_id, {', '.join(shares)} FROM sales_transactions GROUP BY ALL"
    )
    expected = run_duckdb_query(sample.folder, f"{sql} HAVING count(*) >= 30")
    assert_same_rows(clustered.drop("cluster_id"), expected)

    clustered_pdf = clustered.toPandas()
    points = clustered_pdf.filter(like="share")
    labels = clustered_pdf.cluster_id.values
    assert set(labels) == set(range(5))
    centroids = points.groupby(labels).mean().values
    squared_distances = ((points.values[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    total_sum_of_squares = ((points - points.mean()) ** 2).values.sum()
    assert (
        squared_distances[range(len(labels)), labels].sum()
        <= 0.3 * total_sum_of_squares
    )


def test_identical_seasonal_shares_map_to_one_cluster(given):
    data = given(
        sales_transactions=[{"medicine_id": n, "quantity_sold": n} for n in (1, 2, 3)]
    )
    assert (
        len(
            set(values(seasonal_demand_clusters(data.sales, min_sales=1), "cluster_id"))
        )
        == 1
    )
