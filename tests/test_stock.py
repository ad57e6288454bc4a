"""Boundary tests for the stock reports, with hand-computed expected results."""

from datetime import datetime, timedelta, timezone

import pytest

from rxshelf.functions.shelf import RISK_BUCKETS
from rxshelf.stock import counts, expiry, levels, rebalancing, turnover, value
from tests.support import NOW, day, hours_after_midnight, values


def test_low_stock_alert_requires_active_medicine_strictly_below_reorder_level(given):
    dataset = given(
        medicines=[{}, {"is_discontinued": True}],
        inventory=[
            {"stock_quantity": 9},
            {"stock_quantity": 10},
            {"stock_quantity": 0, "medicine_id": 2},
            {"stock_quantity": 0, "medicine_id": 404},
        ],
    )
    alerts_df = levels.low_stock_alert(dataset.inventory, dataset.medicines)
    assert values(alerts_df, "medicine_id", "units_short") == [(1, 1)]


def test_low_stock_alert_returns_all_rows_without_limit(given):
    dataset = given(
        medicines=[{}], inventory=[{"stock_quantity": n % 10} for n in range(70)]
    )
    alerts_df = levels.low_stock_alert(dataset.inventory, dataset.medicines, limit=None)
    assert values(alerts_df, "units_short") == sorted(
        list(range(1, 11)) * 7, reverse=True
    )


@pytest.mark.parametrize("ahead", [0, 2, 3, 19, 200])
def test_discontinued_rows_do_not_count_toward_low_stock_alert_limit(given, ahead):
    discontinued_rows = [{"medicine_id": 2, "stock_quantity": 0}] * ahead
    dataset = given(
        medicines=[{}, {"is_discontinued": True}],
        inventory=[
            *discontinued_rows,
            *({"stock_quantity": units} for units in (7, 5, 9)),
        ],
    )
    alerts_df = levels.low_stock_alert(dataset.inventory, dataset.medicines, limit=2)
    assert values(alerts_df, "units_short") == [5, 3]


@pytest.mark.parametrize(
    "as_of",
    [NOW, NOW.replace(tzinfo=None), NOW.astimezone(timezone(timedelta(hours=13)))],
)
def test_days_to_expiry_are_truncated_but_buckets_use_fractional_days(given, as_of):
    day_offsets = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
    dataset = given(
        medicines=[{}], inventory=[{"expiry_date": day(n)} for n in day_offsets]
    )
    expiring_df = expiry.expiring_soon(dataset.inventory, dataset.medicines, as_of)
    assert values(expiring_df, "days_to_expiry", "bucket") == [
        (0, "0-30 days"),
        (29, "0-30 days"),
        (30, "31-60 days"),
        (59, "31-60 days"),
        (60, "61-90 days"),
        (89, "61-90 days"),
    ]


def test_days_to_expiry_equal_calendar_days_at_midnight(given):
    day_offsets = [-1, 0, 30, 120, 121]
    dataset = given(
        medicines=[{}], inventory=[{"expiry_date": day(n)} for n in day_offsets]
    )
    expiring_df = expiry.expiring_soon(
        dataset.inventory, dataset.medicines, datetime(2026, 5, 24), 120
    )
    assert values(expiring_df, "days_to_expiry", "bucket") == [
        (0, "0-30 days"),
        (30, "0-30 days"),
        (120, "61-120 days"),
    ]


def test_expiry_risk_matrix_has_every_bucket_for_every_warehouse(given):
    day_offsets = [-1, 0, 1, 30, 31, 60, 61, 90, 91, 180, 181]
    rows = [{"expiry_date": day(n)} for n in day_offsets]
    dataset = given(
        inventory=[*rows, {"expiry_date": day(-5), "warehouse_location": "South"}]
    )
    matrix_df = expiry.expiry_risk_matrix(dataset.inventory, NOW)
    assert matrix_df.columns == ["warehouse_location", *RISK_BUCKETS]
    assert values(matrix_df) == [
        ("North", 2, 2, 2, 2, 2, 1),
        ("South", 1, 0, 0, 0, 0, 0),
    ]


def test_null_price_handling_is_report_specific(given):
    near_expiry = {"reorder_level": 50, "expiry_date": day(5)}
    dataset = given(
        medicines=[{"price_inr": 2.5}, {"price_inr": None, "is_discontinued": True}],
        inventory=[
            near_expiry | {"stock_quantity": 100},
            near_expiry | {"stock_quantity": 101},
            near_expiry | {"stock_quantity": 101, "medicine_id": 2},
            near_expiry | {"stock_quantity": 0, "medicine_id": 2},
        ],
    )
    tables = dataset.inventory, dataset.medicines
    assert values(value.inventory_value_by_manufacturer(*tables)) == [
        (None, 1, 201, 502.5)
    ]
    assert values(expiry.overstock_near_expiry(*tables, NOW), "value_at_risk_inr") == [
        252.5
    ]
    assert values(value.discontinued_in_stock(*tables), "deadstock_value_inr") == [0.0]


def test_stock_valuation_rounds_half_away_from_zero(given):
    prices = [1.005, -1.005, 2.675, 0.00495]
    dataset = given(
        medicines=[{"price_inr": price} for price in prices],
        inventory=[{"medicine_id": n, "stock_quantity": 1} for n in range(1, 5)],
    )
    valuation_df = value.stock_valuation(dataset.inventory, dataset.medicines).orderBy(
        "inventory_id"
    )
    assert values(valuation_df, "stock_value_inr") == [1.01, -1.01, 2.68, 0.01]


def test_waste_projection_allocates_no_demand_to_expired_stock(given, either_way):
    lots = [(10, 30), (10, 5), (40, 20), (50, 100)]
    dataset = given(
        medicines=[{}],
        sales_transactions=[{"quantity_sold": 365}],
        inventory=[
            {"expiry_date": day(n), "stock_quantity": units} for n, units in lots
        ],
    )
    projection_df = expiry.expiry_waste_projection(
        dataset.inventory, dataset.sales, dataset.medicines, NOW
    )
    actual = values(
        projection_df.orderBy("inventory_id"), "projected_sold", "projected_waste"
    )
    assert actual == [(10, 20), (0, 5), (20, 0), (20, 80)]


def test_stock_transfers_allocate_largest_surplus_first(given):
    stock_levels = {"A": 17, "B": 14, "C": 0, "D": 7, "E": 10}
    rows = [
        {"warehouse_location": name, "stock_quantity": units}
        for name, units in stock_levels.items()
    ]
    dataset = given(medicines=[{}], inventory=rows)
    transfers_df = rebalancing.stock_transfers(
        dataset.inventory, dataset.medicines, NOW
    )
    assert sorted(values(transfers_df)) == [
        (1, "A", "C", 7),
        (1, "B", "C", 3),
        (1, "B", "D", 1),
    ]


def test_substitutes_exclude_original_medicine(given):
    dataset = given(
        medicines=[
            {"short_composition1": "Amox (5mg)", "price_inr": 1.0},
            {
                "short_composition1": " AMOX(5 mg)",
                "short_composition2": "",
                "price_inr": 2.0,
            },
            {"short_composition1": "Amox (9mg)", "price_inr": 0.5},
        ],
        inventory=[{"stock_quantity": 0}, {}, {"medicine_id": 2}, {"medicine_id": 3}],
    )
    substitutes_df = rebalancing.substitutes_for_low_stock(
        dataset.inventory, dataset.medicines, NOW
    )
    assert values(substitutes_df) == [(1, 1, "North", 1, 2, 2.0)]


def test_low_stock_period_ends_at_next_valid_count_reaching_reorder_level(
    given, either_way
):
    quantities = [50, 5, -1, 2, 10, 50, 9]
    messages = [
        {"stock_quantity": units, "counted_at": hours_after_midnight(n / 2)}
        for n, units in enumerate(quantities)
    ]
    dataset = given(medicines=[{}], stock_feed=messages)
    periods_df = levels.low_stock_spells(dataset.read("stock_feed"), dataset.medicines)
    assert sorted(values(periods_df)) == [
        (1, 1, hours_after_midnight(0.5), hours_after_midnight(2), 1.5, 2, 2),
        (1, 2, hours_after_midnight(3), None, None, 1, 9),
    ]


def test_daily_position_removes_relocated_stock_from_previous_warehouse_same_day(given):
    dataset = given(
        medicines=[{}],
        inventory=[{}, {"stock_quantity": 3}],
        stock_feed=[
            {"stock_quantity": 70, "counted_at": hours_after_midnight(23)},
            {"stock_quantity": 90, "counted_at": hours_after_midnight(1)},
            {
                "stock_quantity": 5,
                "counted_at": hours_after_midnight(48),
                "warehouse_location": "South",
            },
        ],
    )
    position_df = counts.daily_stock_position(
        dataset.read("stock_feed"), dataset.inventory, dataset.medicines
    )
    assert sorted(values(position_df)) == [
        ("North", day(1), 2, 1, 73, 730),
        ("North", day(3), 1, 1, 3, 30),
        ("South", day(3), 1, 1, 5, 50),
    ]


def test_reconciliation_detects_shrinkage_despite_restock(given, either_way):
    dataset = given(
        medicines=[{}],
        inventory=[{}],
        stock_feed=[{"stock_quantity": units} for units in (80, 130, 125)],
        sales_feed=[
            {"transaction_id": 1, "quantity_sold": 18},
            {"transaction_id": 2, "sale_date": day(0).isoformat()},
        ],
    )
    feeds = dataset.read("stock_feed"), dataset.read("sales_feed")
    result_df = counts.stock_reconciliation(
        *feeds, dataset.inventory, dataset.medicines, NOW
    )
    assert values(result_df) == [(1, 3, hours_after_midnight(0), 50, 25, 0, 18, 7, 70)]


def test_age_band_upper_bounds_are_inclusive(given):
    restock_dates = [*(day(-age) for age in (0, 30, 31, 60, 61, 90, 91)), None]
    dataset = given(
        medicines=[{}],
        inventory=[{"last_restocked_date": date} for date in restock_dates],
    )
    age_bands_df = turnover.stock_ageing(dataset.inventory, dataset.medicines, NOW)
    assert dict(values(age_bands_df, "age_band", "value_share")) == {
        "0-30 days": 0.25,
        "31-60 days": 0.25,
        "61-90 days": 0.25,
        "over 90 days": 0.125,
        "unknown": 0.125,
    }


def test_turnover_uses_trailing_year_sales_at_lowest_unit_cost(given):
    dataset = given(
        medicines=[{}, {}],
        inventory=[{}, {"medicine_id": 2}],
        sales_transactions=[{"quantity_sold": 300}, {"sale_date": day(-365)}],
        suppliers=[{}, {"unit_cost": 9.0}],
    )
    assert values(turnover.inventory_turnover(dataset.tables(), NOW)) == [
        (None, 1, 400, 1200, 3, 4.5)
    ]
