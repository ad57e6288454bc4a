"""Tests for price, cost and revenue analyses using small, hand-calculated cases."""

import pytest

from rxshelf.catalog.repricing import list_price_history, stock_revaluation
from rxshelf.demand.revenue import revenue_bridge
from rxshelf.procurement.costs import generic_savings, supplier_cost_inflation
from rxshelf.stock.counts import cycle_count_plan
from tests.support import NOW, assert_same_rows, day, hours_after_midnight, values

MONEY_QUERIES = """
    abc_classes budgeted_purchase_orders daily_stock_position expired_stock_rollup
    expiry_waste_projection export_stock_valuation inventory_turnover
    inventory_value_by_manufacturer joint_replenishment_plan manufacturer_monthly_revenue
    revenue_at_listed_price revenue_bridge stock_ageing stock_reconciliation stock_revaluation
    supplier_cost_inflation supplier_loss_impact warehouse_stock_health
""".split()


def test_price_history_adds_version_only_for_parseable_price_change(given, either_way):
    updates = [(1, "10"), (2, "99"), (2, "12"), (3, "12d"), (4, "12.0"), (5, "10")]
    changes = [
        {"id": 1, "changed_at": hours_after_midnight(hour), "price": price}
        for hour, price in updates
    ]
    data = given(medicines=[{}, {"price_inr": None}], catalog_feed=changes)
    assert_same_rows(
        list_price_history(data.medicines, data.read("catalog_feed")),
        [
            (1, None, hours_after_midnight(2), 10.0),
            (1, hours_after_midnight(2), hours_after_midnight(5), 12.0),
            (1, hours_after_midnight(5), None, 10.0),
            (2, None, None, None),
        ],
    )


def test_revaluation_separates_price_changes_from_missing_prices(given):
    prices = {1: (10.0, "12"), 2: (10.0, "7"), 3: (None, "5"), 4: (10.0, "NA")}
    data = given(
        medicines=[*({"price_inr": old} for old, _ in prices.values()), {}],
        inventory=[{"medicine_id": key} for key in range(1, 6)],
        catalog_feed=[{"id": key, "price": new} for key, (_, new) in prices.items()],
    )
    revalued = stock_revaluation(
        data.inventory, data.medicines, data.read("catalog_feed")
    )
    assert values(revalued) == [("North", 4000, 200, 300, 500, 1000, 3400)]


def test_revenue_bridge_reconciles_prior_and_current_periods(given):
    in_window = [
        (1, 0, 1),
        (2, -91, 2),
        (2, -90, 5),
        (3, -181, 9),
        (3, -1, 4),
        (4, -100, 7),
    ]
    out_of_window = [(1, -182, 50), (4, 1, 50)]
    sales = [
        {"medicine_id": key, "sale_date": day(offset), "quantity_sold": units}
        for key, offset, units in in_window + out_of_window
    ]
    data = given(medicines=[{}] * 4, sales_transactions=sales)
    bridge = revenue_bridge(data.sales, data.medicines, NOW)
    assert values(bridge) == [(None, 180, 10, 30, -50, -70, 100)]


def test_cost_inflation_is_weighted_by_sales_volume(given):
    data = given(
        suppliers=[{}, {"medicine_id": 2}],
        sales_transactions=[
            {"quantity_sold": 90},
            {"medicine_id": 2, "quantity_sold": 10},
        ],
        offer_feed=[
            {
                "unit_cost": 5.0,
                "lead_time_days": 8,
                "quoted_at": hours_after_midnight(2),
            },
            {"unit_cost": 1.0, "quoted_at": hours_after_midnight(1)},
            {"medicine_id": 2, "unit_cost": 2.0},
            {"medicine_id": 2, "supplier_name": "Newcomer"},
        ],
    )
    inflation = supplier_cost_inflation(
        data.read("offer_feed"), data.suppliers, data.sales
    )
    assert values(inflation) == [("Acme", 2, 1, 1, 70, pytest.approx(470 / 400), 1.5)]


def test_generic_substitute_must_be_active_with_same_pack_size_and_positive_cost(given):
    tablets = {"short_composition1": "Amox (5mg)", "pack_size_label": "10 tablets"}
    medicines = [
        tablets,
        tablets | {"short_composition1": "AMOX(5mg) "},
        tablets | {"is_discontinued": True},
        tablets | {"pack_size_label": "2 tablets"},
        tablets,
    ]
    costs = enumerate([4.0, 3.0, 1.0, 1.0, 0.0], start=1)
    data = given(
        medicines=medicines,
        suppliers=[{"medicine_id": key, "unit_cost": cost} for key, cost in costs],
        sales_transactions=[{"quantity_sold": 6}, {"medicine_id": 2}],
    )
    savings = generic_savings(data.sales, data.medicines, data.suppliers)
    assert values(savings) == [(1, 6, 4, 2, 3, 6)]


def test_cycle_count_plan_prioritizes_high_revenue_and_low_stock_items(given):
    data = given(
        medicines=[{}, {}],
        inventory=[{}, {"medicine_id": 2}, {"medicine_id": 2}],
        sales_transactions=[{}],
        stock_feed=[{"inventory_id": 3, "medicine_id": 2, "stock_quantity": 9}],
    )
    counts = data.read("stock_feed")
    plan = cycle_count_plan(counts, data.inventory, data.sales, data.medicines, NOW)
    schedule = sorted(values(plan, "inventory_id", "abc_class", "next_count_on"))
    assert schedule == [(1, "A", day(7)), (2, "C", day(90)), (3, "C", day(8))]
