"""Tests comparing approximate query results with exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxshelf.definitions import render_sql
from rxshelf.demand import queries, sketches
from rxshelf.demand.similarity import similar_demand_neighbours
from rxshelf.plans import derived, feeds
from rxshelf.sources.dataset import Dataset
from tests.support import day, run_duckdb_query, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_near(estimate, truth):
    return estimate >= 1 and abs(estimate - truth) <= max(2, 0.05 * truth)


def test_approx_medicines_sold_is_within_tolerance(spark, folder):
    sql = """
        SELECT manufacturer_name, coalesce(season, 'All') AS period, count(*) AS sales,
               count(DISTINCT medicine_id) AS medicines
        FROM sales_transactions JOIN medicines USING (medicine_id)
        GROUP BY manufacturer_name, ROLLUP (season)
    """
    exact = {row[:3]: row[3] for row in values(run_duckdb_query(folder, sql))}
    actual = values(queries.approx_medicines_sold(spark, folder))
    assert len(actual) == len(exact) and all(
        is_near(row[3], exact[row[:3]]) for row in actual
    )


def test_stored_sketches_estimate_rolling_distinct_counts_after_late_sales(
    spark, folder
):
    data = Dataset(spark, folder)
    with data.working_copy("medicines", "sales_transactions").transaction() as tx:
        derived.write_assortment_sketches(tx)
        feeds.append_sales(tx, data.read("sales_feed"))
    ids_by_date = defaultdict(set)
    for sale_date, medicine in values(
        tx.read("sales_transactions"), "sale_date", "medicine_id"
    ):
        ids_by_date[sale_date].add(medicine)
    actual = values(sketches.rolling_assortment(tx.read(derived.ASSORTMENT_SKETCHES)))
    assert sorted(row[0] for row in actual) == sorted(ids_by_date)
    for end_date, *estimates in actual:
        for estimate, days in zip(estimates, [0, 6, 90], strict=True):
            window_id_sets = [
                ids_by_date[d] for d in ids_by_date if 0 <= (end_date - d).days <= days
            ]
            assert is_near(estimate, len(set().union(*window_id_sets)))


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(900_000).select(
        F.col("id").alias("medicine_id"),
        F.date_add(F.lit(day(0)), (F.col("id") % 3 * 5).cast("int")).alias("sale_date"),
    )
    daily_sketches_df = sketches.daily_assortment_sketches(sales_df)
    assert max(map(len, values(daily_sketches_df, "sketch"))) < 17_000
    _, *estimates = max(values(sketches.rolling_assortment(daily_sketches_df)))
    assert all(map(is_near, estimates, [300_000, 600_000, 900_000]))


def test_daily_demand_quantiles_are_within_rank_error(spark, folder):
    sql = f"""
        SELECT strftime(sale_date, '%Y-%m') AS month, list(day_qty ORDER BY day_qty) AS days
        FROM ({render_sql("demand", "daily_sales")}) GROUP BY ALL
    """
    exact = dict(values(run_duckdb_query(folder, sql)))
    actual = values(queries.approx_daily_demand_quantiles(spark, folder))
    assert len(actual) == len(exact)
    for month, n, *quantiles, max_qty in actual:
        daily_totals = exact[month]
        assert (n, max_qty) == (
            len(daily_totals),
            daily_totals[-1],
        ) and quantiles == sorted(quantiles)
        for prob, estimate in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            acceptable = [
                qty
                for rank, qty in enumerate(daily_totals, 1)
                if abs(rank - prob * n) <= n / 1000 + 1
            ]
            assert estimate in acceptable


def test_similar_demand_neighbours_meet_recall_target(spark, folder):
    sql = """
        SELECT medicine_id, month(sale_date) AS month, sum(quantity_sold)::BIGINT AS units
        FROM (FROM sales_transactions QUALIFY count(*) OVER (PARTITION BY medicine_id) >= 30)
        GROUP BY ALL
    """
    profiles = defaultdict(lambda: np.zeros(12))
    for medicine, month, units in values(run_duckdb_query(folder, sql)):
        profiles[medicine][month - 1] = units
    unit_vectors = {
        medicine: units / np.linalg.norm(units) for medicine, units in profiles.items()
    }

    actual = defaultdict(list)
    neighbours_df = similar_demand_neighbours(
        Dataset(spark, folder).sales, cell_size=16, probes=12
    )
    for medicine, *row in sorted(values(neighbours_df)):
        actual[medicine].append(row)
    assert actual.keys() == unit_vectors.keys()
    hits = []
    for medicine, vector in unit_vectors.items():
        exact = {
            other: vector @ unit_vectors[other]
            for other in unit_vectors
            if other != medicine
        }
        ranks, neighbour_ids, similarities = map(list, zip(*actual[medicine]))
        assert ranks == [1, 2, 3, 4, 5] and len(set(neighbour_ids)) == 5
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [exact[other] for other in neighbour_ids], abs=1e-12
        )
        hits += [
            similarity >= sorted(exact.values())[-5] - 1e-9
            for similarity in similarities
        ]
    assert np.mean(hits) >= 0.95


def test_medicines_with_identical_profiles_are_neighbours(given):
    same_profile_sales = [{"medicine_id": n, "quantity_sold": n} for n in range(1, 41)]
    sales_df = given(
        sales_transactions=[
            *same_profile_sales,
            {"medicine_id": 0, "sale_date": day(-40)},
        ]
    ).sales
    actual = values(similar_demand_neighbours(sales_df, min_sales=1))
    assert (
        len({(medicine, other) for medicine, _, other, _ in actual})
        == len(actual)
        == 41 * 5
    )
    assert all(
        other != medicine and similarity == bool(medicine)
        for medicine, _, other, similarity in actual
    )
    assert (
        similar_demand_neighbours(
            sales_df.where("medicine_id < 3"), min_sales=1
        ).count()
        == 3 * 2
    )
