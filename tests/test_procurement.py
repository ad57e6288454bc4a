"""Tests for procurement reports using hand-calculated boundary cases."""

import math
from collections import defaultdict

import pytest

from rxshelf.definitions import render_sql
from rxshelf.procurement import backtests, buying, offers, queries, reorder, suppliers
from rxshelf.sources.dataset import Dataset
from tests.support import (
    NOW,
    assert_matches_sql_definition,
    assert_same_rows,
    day,
    run_duckdb_query,
    hours_after_midnight,
    values,
)


def terms(*pairs):
    return [{"unit_cost": cost, "lead_time_days": days} for cost, days in pairs]


def test_reorder_quantity_requires_sales_and_offer_and_truncates_in_double_precision(
    given,
):
    data = given(
        medicines=[{"is_discontinued": True}, {}, {}, {}],
        inventory=[{"medicine_id": n, "stock_quantity": 0} for n in range(1, 5)],
        sales_transactions=[
            {"medicine_id": n, "quantity_sold": units}
            for n, units in [(1, 730), (2, 511), (3, 9)]
        ],
        suppliers=[
            {"medicine_id": n, "lead_time_days": days}
            for n, days in [(1, 9), (1, 5), (2, 3), (4, 1)]
        ],
    )
    result = reorder.reorder_quantity(
        data.sales, data.medicines, data.inventory, data.suppliers
    )
    columns = "avg_daily_sales", "lead_time_days", "recommended_qty"
    assert values(result, *columns) == [(2.0, 5, 24), (1.4, 3, 13)]


def test_cost_and_lead_time_are_ranked_independently(given, either_way):
    offer_rows = terms((1, 14), (2, 15), (3, 14))
    data = given(medicines=[{}], sales_transactions=[{}], suppliers=offer_rows)
    ranking = offers.supplier_cost_ranking(data.sales, data.medicines, data.suppliers)
    assert values(ranking, "cost_rank", "speed_rank") == [(1, 1), (2, 3), (3, 1)]


def test_pareto_frontier_keeps_tied_offers(given):
    data = given(suppliers=terms((5, 2), (5, 2), (5, 3), (6, 2), (3, 9), (3, 10)))
    frontier = offers.supplier_tradeoff_offers(data.suppliers)
    result = sorted(values(frontier, "supplier_id", "extra_cost", "days_saved"))
    assert result == [(1, 2, 7), (2, 2, 7), (5, 0, 0)]


def test_reverting_to_previous_terms_creates_new_version(given, either_way):
    quotes = [
        {"unit_cost": cost, "quoted_at": hours_after_midnight(n)}
        for n, cost in enumerate([4, 4, 5, 4, 4])
    ]
    data = given(medicines=[{}], offer_feed=quotes)
    history = offers.offer_terms_history(data.read("offer_feed"), data.medicines)
    assert sorted(values(history, "valid_from", "valid_to", "unit_cost")) == [
        (hours_after_midnight(0), hours_after_midnight(2), 4),
        (hours_after_midnight(2), hours_after_midnight(3), 5),
        (hours_after_midnight(3), None, 4),
    ]


def test_backtest_includes_boundary_windows_and_excludes_future_windows(given):
    data = given(
        sales_transactions=[
            {"quantity_sold": 365, "sale_date": day(-1)},
            {"quantity_sold": 365, "sale_date": day(1), "medicine_id": 2},
        ],
        suppliers=[{}, {"medicine_id": 2}],
    )
    result = backtests.reorder_rule_backtest(data.sales, data.suppliers, NOW)
    assert sorted(values(result)) == [
        (1, 5, 12, 361, 2, 365, 359 / 361),
        (2, 5, 12, 361, 0, 0, 1),
    ]


@pytest.mark.parametrize("lead_time", [1, 2, 30, 364, 365])
def test_backtest_matches_brute_force_window_sums(given, lead_time):
    # Synthetic data: daily sales extending past both ends of the date range, boundary dates
    # only, old sales and returns.
    daily_units_by_medicine = {
        1: {n: 1 + n * n % 11 + 400 * (n % 90 == 0) for n in range(-370, 5)},
        2: {-365: 7, -364: 300, 0: 200, 1: 9},
        3: {-800: 50},
        4: {-100: 900, -99: -400, -3: 30},
        5: {-200: -730},
    }
    data = given(
        sales_transactions=[
            {
                "medicine_id": medicine_id,
                "sale_date": day(offset),
                "quantity_sold": units,
            }
            for medicine_id, daily_units in daily_units_by_medicine.items()
            for offset, units in daily_units.items()
        ],
        suppliers=[
            {"medicine_id": n, "lead_time_days": lead_time}
            for n in daily_units_by_medicine
        ],
    )
    result = backtests.reorder_rule_backtest(data.sales, data.suppliers, NOW)
    assert_matches_sql_definition(result, queries.reorder_rule_backtest, data.folder)


@pytest.mark.parametrize("contenders", [1, 3])
def test_shortlist_is_independent_of_candidate_batch_size(
    spark, awkward_dir, contenders
):
    data = Dataset(spark, awkward_dir)
    shortlist = suppliers.supplier_shortlist(
        data.suppliers, data.sales, contenders=contenders
    )
    assert_matches_sql_definition(shortlist, queries.supplier_shortlist, awkward_dir)


def test_shortlist_breaks_ties_by_name_across_candidate_batches(given):
    catalogs = {"Top": [1, 2, 3], "Zed": [3, 4], "Abe": [5]}
    data = given(
        sales_transactions=[{"medicine_id": n} for n in range(1, 6)],
        suppliers=[
            {"supplier_name": s, "medicine_id": n}
            for s in catalogs
            for n in catalogs[s]
        ],
    )
    shortlist = suppliers.supplier_shortlist(data.suppliers, data.sales, contenders=2)
    assert values(shortlist, "supplier_name") == ["Top", "Abe", "Zed"]


def simulate_inventory_year(daily_demand, reorder_level, target_stock, lead_time):
    """Simulate inventory day by day and return the order count and units of lost sales."""
    stock = target_stock
    deliveries = {}
    orders = 0
    lost = 0
    for day_index, units in enumerate(daily_demand):
        stock += deliveries.pop(day_index, 0)
        lost = lost + max(units - stock, 0)
        stock = max(stock - units, 0)
        if units and stock < reorder_level and not deliveries:
            deliveries[day_index + max(lead_time, 1)] = target_stock - stock
            orders += 1
    return orders, lost


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_reorder_level_backtest_matches_daily_simulation(request, spark, tables):
    folder = request.getfixturevalue(tables)
    series = defaultdict(list)
    expected = []
    for medicine_id, *_, units in sorted(
        values(run_duckdb_query(folder, render_sql("demand", "gapless_year")))
    ):
        series[medicine_id].append(units)
    reorder_points = values(
        run_duckdb_query(folder, render_sql("procurement", "safety_stock_levels"))
    )
    for medicine_id, _, _, lead_time, _, derived, stored in reorder_points:
        demand = sum(series[medicine_id])
        quantity = max(int(demand / 365 * lead_time + demand / 365 * 7), 1)
        levels = (
            {} if stored is None else {"stored": stored, "derived": math.ceil(derived)}
        )
        for policy, level in levels.items():
            orders, lost = simulate_inventory_year(
                series[medicine_id], level, level + quantity, lead_time
            )
            expected.append(
                (medicine_id, policy, level, demand, orders, lost, 1 - lost / demand)
            )
    assert_same_rows(queries.reorder_level_backtest(spark, folder), expected)


def test_budget_funds_order_lines_in_strict_priority_order(given):
    medicines = [{"medicine_id": n} for n in (1, 2, 3)]
    data = given(
        medicines=medicines,
        inventory=[row | {"stock_quantity": row["medicine_id"]} for row in medicines],
        sales_transactions=[row | {"quantity_sold": 365} for row in medicines],
        suppliers=[
            row | {"unit_cost": cost} for row, cost in zip(medicines, [5, 50, 1])
        ],
    )
    for budget, n_funded in [(59, 0), (60, 1), (100, 1), (672, 3)]:
        lines = buying.budgeted_purchase_orders(data.tables(), NOW, budget).orderBy(
            "priority"
        )
        assert values(lines, "slack_days", "cumulative_cost_inr", "is_funded") == [
            (-4, 60, n_funded > 0),
            (-3, 660, n_funded > 1),
            (-2, 672, n_funded > 2),
        ]


def test_eoq_prefers_shorter_lead_time_for_volatile_demand(given):
    steady_sales = [{"sale_date": day(-age), "quantity_sold": 2} for age in range(365)]
    data = given(
        medicines=[{}, {}],
        sales_transactions=[*steady_sales, {"medicine_id": 2, "quantity_sold": 730}],
        suppliers=[
            offer | {"medicine_id": n}
            for n in (1, 2)
            for offer in terms((4, 25), (4.1, 1), (0, 1))
        ],
    )
    result = buying.economic_order_quantities(
        data.sales, data.medicines, data.suppliers, NOW, 365
    )
    assert sorted(values(result, "supplier_id", "order_qty")) == [(1, 730), (5, 721)]


def test_supplier_loss_fallback_excludes_offers_from_same_supplier(given):
    data = given(
        sales_transactions=[
            {"quantity_sold": 10},
            {"medicine_id": 2, "quantity_sold": 3},
        ],
        suppliers=[
            {},
            {"unit_cost": 5.0},
            {"unit_cost": 7.0, "supplier_name": "Bell"},
            {"medicine_id": 2},
        ],
    )
    impact = suppliers.supplier_loss_impact(data.suppliers, data.sales)
    assert values(impact) == [("Acme", 2, 52, 30, 1, 3)]
