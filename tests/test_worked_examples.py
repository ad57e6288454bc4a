"""Boundary tests for registered queries, with small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from rxshelf.registry import all_queries
from tests.support import assert_same_rows, day, hours_after_midnight, values


@pytest.fixture
def answer(spark, given):
    """Return a function that runs a named query on the input rows provided for each table."""
    return lambda query_name, **tables: all_queries()[query_name](
        spark, given(**tables).folder
    )


def rows(columns, *records):
    return [dict(zip(columns.split(), record)) for record in records]


def sales(*records):
    return rows("medicine_id sale_date quantity_sold season", *records)


def stock(*records):
    return rows("medicine_id stock_quantity expiry_date warehouse_location", *records)


def offers(*records):
    return rows("medicine_id supplier_name unit_cost lead_time_days", *records)


def test_warehouse_stock_health(answer):
    result_df = answer(
        "warehouse_stock_health",
        medicines=[
            {},
            {"is_discontinued": True, "price_inr": 2.0},
            {"price_inr": None},
        ],
        inventory=stock(
            *[
                (1, 9, day(0)),
                (1, 10),
                (1, 20, day(1)),
                (1, 21, day(90)),
                (1, 22, day(91)),
            ],
            *[(2, 3), (3, 4, day(0), "north")],
        ),
    )
    assert sorted(values(result_df)) == [
        ("North", 6, 826, 1, 1, 90, 210, 6),
        ("north", 1, 0, 1, 6, 0, 0, 0),
    ]


def test_idle_stock(answer):
    result_df = answer(
        "idle_stock",
        medicines=[{}, {}, {}, {"price_inr": None}, {}],
        inventory=stock((1, 2, day(-5)), (1, 3), (2, 1), (3, 1), (4, 7), (5, 0)),
        sales_transactions=sales((1, day(-91)), (2, day(-90)), (3, day(4))),
    )
    assert sorted(values(result_df)) == [
        (1, "Alpha", 5, day(-91), 91, 50),
        (4, "Alpha", 7, None, None, None),
    ]


def test_expired_stock_rollup(answer):
    result_df = answer(
        "expired_stock_rollup",
        medicines=[{}, {"manufacturer_name": "Acme", "price_inr": None}],
        inventory=stock(
            *[(1, 2, day(0)), (1, 3, day(-1), "South")],
            *[(2, 4, day(0)), (2, 9, day(1)), (2, 0, day(0), "South")],
        ),
    )
    expected = [
        ("both", "North", None, 1, 2, 0, 20.0),
        ("both", "South", None, 1, 3, 0, 30.0),
        ("both", "North", "Acme", 1, 4, 4, 0.0),
        ("warehouse", "North", None, 2, 6, 4, 20.0),
        ("warehouse", "South", None, 1, 3, 0, 30.0),
        ("manufacturer", None, None, 1, 5, 0, 50.0),
        ("manufacturer", None, "Acme", 1, 4, 4, 0.0),
        ("total", None, None, 2, 9, 4, 50.0),
    ]
    assert_same_rows(result_df, expected)


def test_outbreak_signal_requires_over_twice_baseline_and_eight_weeks_of_history(
    answer,
):
    compositions = [("Zinc (5mg)", " zinc(1mg)"), ("ZINC",), ("Iron",), ("Salt",)]
    result_df = answer(
        "ingredient_outbreak_signal",
        medicines=rows("short_composition1 short_composition2", *compositions),
        sales_transactions=sales(
            *[(1, day(-56), 16), (1, day(-6), 2), (2, day(0), 3)],
            *[(3, day(-56), 16), (3, day(0), 4), (4, day(-55), 16), (4, day(0), 99)],
        ),
    )
    assert values(result_df) == [("zinc", day(-6), 5, 2, 2)]


def test_intermittent_demand_forecast(answer):
    sales_rows = sales(
        *[(1, day(-12), 10), (1, day(-10), 15), (1, day(-10), 5), (1, day(0), 1)],
        *[(1, day(1), 99), (2, day(0), 1)],
    )
    result_df = answer("intermittent_demand_forecast", sales_transactions=sales_rows)
    assert_same_rows(result_df, [(1, 3, 10.0, 2.8, 10 / 2.8)])


def test_monthly_growth_handles_null_manufacturer_and_requires_consecutive_months(
    answer,
):
    result_df = answer(
        "manufacturer_monthly_revenue",
        medicines=[{}, {"price_inr": None}, {"price_inr": 1.005}],
        suppliers=offers((1, "A", 12.0), (1, "B", 15.0)),
        sales_transactions=sales(
            (1, date(2026, 1, 31), 2),
            (2, date(2026, 2, 1), 3),
            (3, date(2026, 4, 1), 1),
        ),
    )
    assert values(result_df.orderBy("month")) == [
        (None, "2026-01", 2, 20, -4, None),
        (None, "2026-02", 3, 0, 0, 0.5),
        (None, "2026-04", 1, 1.01, 0, None),
    ]


def test_heavy_seller_threshold_includes_exactly_half_a_percent(answer):
    sales_rows = sales(
        (1, day(0), 992), (2, day(0), 2), (2, day(-400), 3), (3, day(0), 3)
    )
    result_df = answer("approx_heavy_sellers", sales_transactions=sales_rows)
    assert_same_rows(result_df, [("Summer", 1, 992, 1000), ("Summer", 2, 5, 1000)])


def test_days_of_cover_equal_to_lead_time_is_not_flagged(answer):
    result_df = answer(
        "days_of_cover",
        sales_transactions=sales(
            *((medicine_id, day(0), 730) for medicine_id in (1, 2, 3))
        ),
        inventory=stock((1, 10, day(1)), (2, 9), (2, 50, day(0))),
        suppliers=offers((1, "A", 4.0, 5), (1, "B", 4.0, 9), (2, "A", 4.0, 5)),
    )
    assert sorted(values(result_df)) == [
        (1, 2, 10, 5, 5, False),
        (2, 2, 9, 4.5, 5, True),
        (3, 2, 0, 0, None, None),
    ]


def test_safety_stock_includes_zero_demand_days(answer):
    result_df = answer(
        "safety_stock_levels",
        sales_transactions=sales(
            (1, day(-364), 365), (1, day(-365), 9), (1, day(1), 9), (2,)
        ),
        suppliers=offers((1, "A", 4.0, 4)),
    )
    safety_stock = 1.65 * math.sqrt(364) * 2
    assert_same_rows(
        result_df, [(1, 1.0, math.sqrt(364), 4, safety_stock, 4 + safety_stock, None)]
    )


def test_supplier_scorecard_counts_ties_and_interpolates_median(answer):
    result_df = answer(
        "supplier_scorecard",
        medicines=[{}, {"price_inr": 0.0}],
        suppliers=offers(
            *[(1, "A", 4.0, 3), (1, "A", 6.0, 8), (1, "B", 4.0, 2)],
            *[(2, "A", 1.0, 4), (2, "A", 1.0, 20)],
        ),
    )
    assert_same_rows(
        result_df, [("A", 4, 2, 2, 1, 1, 6.0, 0.5), ("B", 1, 1, 1, 1, 0, 2.0, 0.4)]
    )


def test_sourcing_gaps(answer):
    result_df = answer(
        "sourcing_gaps",
        medicines=[{}, {}, {}, {}, {"is_discontinued": True}],
        sales_transactions=sales(
            (1, day(-90), 2), (1, day(-91), 9), (2, day(3)), (3,), (4, day(-91)), (5,)
        ),
        suppliers=offers((2, "A"), (2, "A"), (3, "A"), (3, "a")),
        inventory=stock((1, 9), (1, 10)),
    )
    assert sorted(values(result_df)) == [
        (1, "Alpha", "no_supplier", None, 2, 1),
        (2, "Alpha", "single_supplier", "A", 1, 0),
    ]


def test_supplier_cost_index_is_two_at_four_times_sole_competitor_cost(answer):
    competing_offers = offers(
        (1, "A", 4.0), (1, "B", 1.0), (2, "A", 40.0), (2, "B", 10.0)
    )
    excluded_offers = offers((3, "A", 999.0), (3, "C", 0.0))
    result_df = answer(
        "supplier_cost_index", suppliers=competing_offers + excluded_offers
    )
    assert_same_rows(result_df, [("A", 2, 2.0), ("B", 2, 0.5)])


def test_catalog_reload_diff(answer):
    csv_lines = ["1,Alpha,10.00", "2,Beta,NA", "3,,10", "4,Delta,7"]
    result_df = answer(
        "catalog_reload_diff",
        medicines=[{}] * 3,
        catalog_lines=rows("csv_line", *zip(csv_lines)),
        inventory=stock((3, 5), (3, 6)),
    )
    assert sorted(values(result_df)) == [
        (2, "changed", "name,price_inr", 10, None, 0),
        (3, "removed", None, 10, None, 11),
        (4, "added", None, None, 7, 0),
    ]


def test_unit_price_at_exactly_three_times_median_is_not_an_outlier(answer):
    prices_and_sizes = [(9, 1), (10, 1), (40, 2), (40, 1), (90, 1), (182, 2)]
    medicines = [
        (float(price), f"box of {size}", "Zinc") for price, size in prices_and_sizes
    ]
    columns = "price_inr pack_size_label short_composition1"
    result_df = answer("unit_price_outliers", medicines=rows(columns, *medicines))
    assert sorted(values(result_df)) == [(1, 1, 9, 6, 30), (6, 2, 91, 6, 30)]


def test_constraint_report_counts_each_violation_and_ignores_duplicate_messages(answer):
    invalid_message = {
        "message_id": 1,
        "transaction_id": 1,
        "quantity_sold": 0,
        "sale_date": "2026-02-30",
    }
    result_df = answer(
        "constraint_report",
        medicines=[{}],
        sales_transactions=[{}],
        sales_feed=[
            invalid_message,
            invalid_message,
            {"transaction_id": 1, "medicine_id": None},
        ],
        stock_feed=[{"medicine_id": 404, "stock_quantity": 0}],
        offer_feed=[{"unit_cost": math.inf, "supplier_name": ""}],
    )
    assert result_df.count() == 25
    assert sorted(values(result_df.where("violations > 0"))) == [
        ("offer_feed", "range", "unit_cost", 1),
        ("sales_feed", "iso_date", "sale_date", 1),
        ("sales_feed", "not_null", "medicine_id", 1),
        ("sales_feed", "primary_key", "transaction_id", 1),
        ("sales_feed", "range", "quantity_sold", 1),
        ("sales_feed", "stored_key", "transaction_id", 2),
        ("stock_feed", "foreign_key", "medicine_id", 1),
    ]


def test_season_drift_at_season_boundary(answer):
    sales_rows = sales(
        (1, date(2027, 7, 31), 1, "Summer"), (1, date(2027, 8, 1), 2, "Summer")
    )
    result_df = answer("season_drift_audit", sales_transactions=sales_rows)
    assert values(result_df) == [(2, 1, date(2027, 8, 1), 2, "Summer", "Monsoon")]


def test_repeated_pair_audit_distinguishes_exact_duplicates_from_versions(answer):
    result_df = answer(
        "repeated_pair_audit",
        inventory=[{}, {"warehouse_location": "North "}, {}],
        suppliers=[{}, {}, {"unit_cost": 5.0}, {"medicine_id": 2}],
    )
    assert sorted(values(result_df)) == [
        ("inventory", 1, "North", 2, 1, 1, 3),
        ("suppliers", 1, "Acme", 3, 2, 1, 3),
    ]


def test_medicine_profiles(answer):
    result_df = answer(
        "medicine_profile_table",
        medicines=[{}, {}],
        inventory=stock((1, 2, day(0)), (1, 3, day(9)), (1, 0, day(1), "South")),
        sales_transactions=sales((1, day(-91), 4), (1, day(-90), 2), (1, day(-90), 1)),
        suppliers=offers((1, "A", 3.0, 9), (1, "A", 5.0, 2)),
    )
    assert sorted(values(result_df)) == [
        (1, "Alpha", 5, 1, day(9), 7, 3, 2, 1, 3, 2),
        (2, "Alpha", 0, 0, None, 0, 0, 0, 0, None, None),
    ]


def test_parses_ingredients_and_doses(answer):
    compositions = [
        (" Zinc  (1.1 GM) (x)", "Zinc(50µg)"),
        ("Iron (5mg/ml)", "Salt (NA)"),
        ("(5mg)", "Kelp (2mg"),
    ]
    medicines = rows("short_composition1 short_composition2", *compositions)
    assert sorted(values(answer("medicine_ingredient_table", medicines=medicines))) == [
        (1, 1, "zinc", "1.1gm", 1100),
        (1, 2, "zinc", "50µg", 0.05),
        (2, 1, "iron", "5mg/ml", None),
        (2, 2, "salt", None, None),
        (3, 2, "kelp", None, None),
    ]


def test_reconciliation_excludes_sales_after_last_stock_count(answer):
    def make_sale(transaction_id, medicine_id, units, day_offset, received_hour):
        return (
            transaction_id,
            medicine_id,
            units,
            day(day_offset).isoformat(),
            hours_after_midnight(received_hour),
        )

    result_df = answer(
        "stock_reconciliation",
        medicines=[{}, {}],
        inventory=stock((1, 100), (2, 100), (2, 100)),
        stock_feed=rows(
            "inventory_id medicine_id stock_quantity counted_at",
            *[
                (1, 1, 60, hours_after_midnight(30)),
                (2, 2, 90, hours_after_midnight(30)),
            ],
        ),
        sales_feed=rows(
            "transaction_id medicine_id quantity_sold sale_date received_at",
            make_sale(1, 1, 40, 20, 470),
            *[
                make_sale(2, 2, 1, 1, 99),
                make_sale(3, 2, 2, 2, 30),
                make_sale(4, 2, 4, 2, 31),
            ],
        ),
    )
    assert sorted(values(result_df)) == [
        (1, 1, hours_after_midnight(30), 0, 40, 0, 0, 40, 400),
        (2, 1, hours_after_midnight(30), 0, 10, 1, 3, 7, 70),
    ]
