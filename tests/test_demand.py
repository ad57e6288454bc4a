"""Boundary tests for the demand reports, using hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from rxshelf.demand import movers, patterns, revenue, spikes, trends
from rxshelf.functions.dates import next_month, season_of, split_by_season
from tests.support import NOW, day, hours_after_midnight, values


def make_sales_series(quantities, medicine_id=1, step=1):
    """Build one sale per nonzero quantity, with entries `step` days apart and ending today."""
    return [
        {
            "medicine_id": medicine_id,
            "quantity_sold": quantity,
            "sale_date": day(-offset * step),
        }
        for offset, quantity in enumerate(reversed(quantities))
        if quantity
    ]


def test_top_movers_90_day_window_has_inclusive_start_and_no_upper_bound(given):
    sales = [
        {"sale_date": day(n), "quantity_sold": q}
        for n, q in [(-91, 1), (-90, 2), (8, 4)]
    ]
    data = given(medicines=[{}, {}], sales_transactions=[*sales, {"medicine_id": 2}])
    series_df = movers.top_movers_series(data.sales, data.medicines, NOW)
    assert values(series_df) == [("Alpha", 6), ("Alpha", 1)]


def test_velocity_averages_only_days_with_sales(given):
    data = given(
        medicines=[{}], sales_transactions=make_sales_series(range(1, 9), step=10)
    )
    velocity_df = movers.sales_velocity(data.sales, data.medicines)
    assert values(velocity_df, "rolling_7d_avg") == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_calendar_velocity_zero_fills_days_without_sales(given):
    data = given(sales_transactions=make_sales_series([6, 0, 3, 0, 0, 0]))
    velocity_df = movers.calendar_sales_velocity(
        data.sales, NOW, window_days=3
    ).orderBy("sale_date")
    assert values(velocity_df, "rolling_7d_avg") == [6, 3, 3, 1, 1, 0]


def test_spike_threshold_excludes_exactly_twice_the_mean(given):
    sales = make_sales_series([2, 2, 2, 14]) + make_sales_series(
        [1, 1, 4], medicine_id=2
    )
    data = given(medicines=[{}, {}], sales_transactions=sales)
    spikes_df = spikes.sales_spikes(data.sales, data.medicines)
    assert values(spikes_df, "medicine_id", "daily_avg", "spike_multiplier") == [
        (1, 5.0, 2.8)
    ]


def test_day_without_sales_splits_spike_episodes(given):
    data = given(sales_transactions=make_sales_series([1] * 7 + [3, 9, 0, 20]))
    episodes_df = spikes.trailing_spike_episodes(data.sales)
    assert sorted(values(episodes_df, "start_date", "end_date", "episode_units")) == [
        (day(-3), day(-2), 12),
        (day(0), day(0), 20),
    ]


def test_next_month_season_accounts_for_month_end_overflow(spark):
    expected = {
        date(2026, 1, 28): "Winter",
        date(2026, 1, 29): "Spring",
        date(2028, 1, 29): "Winter",
        date(2026, 3, 31): "Summer",
        date(2026, 10, 31): "Winter",
    }
    dates_df = spark.createDataFrame([(today,) for today in expected], "today date")
    assert (
        dict(dates_df.select("today", season_of(next_month("today"))).collect())
        == expected
    )


def test_period_is_split_at_season_boundaries():
    assert split_by_season(date(2026, 2, 27), 65) == [
        ("Winter", range(0, 2)),
        ("Spring", range(2, 63)),
        ("Summer", range(63, 65)),
    ]


def test_abc_class_ends_when_preceding_cumulative_share_equals_threshold(given):
    sales = [
        {"medicine_id": n, "quantity_sold": q} for n, q in enumerate([80, 15, 5], 1)
    ]
    data = given(medicines=[{"price_inr": 0.1}] * 3, sales_transactions=sales)
    abc_df = revenue.abc_classes(data.sales, data.medicines).orderBy("revenue_rank")
    assert values(abc_df, "cumulative_share", "abc_class") == [
        (0.8, "A"),
        (0.95, "B"),
        (1, "C"),
    ]


def test_price_takes_effect_at_first_midnight_at_or_after_change(given, either_way):
    data = given(
        medicines=[{}],
        catalog_feed=[
            {"id": 1, "price": "20", "changed_at": hours_after_midnight(0)},
            {
                "id": 1,
                "price": "30",
                "changed_at": hours_after_midnight(0) + timedelta(microseconds=1),
            },
            {"id": 1, "price": "₹40", "changed_at": hours_after_midnight(1)},
        ],
        sales_feed=[
            {"transaction_id": n, "sale_date": day(n).isoformat()} for n in range(3)
        ],
    )
    feeds = data.read("sales_feed"), data.read("catalog_feed")
    priced_df = revenue.revenue_at_listed_price(*feeds, data.medicines).orderBy(
        "sale_date"
    )
    assert values(priced_df, "price_inr") == [10, 20, 30]


def test_constant_demand_has_zero_slope_and_earliest_shift_date(given):
    data = given(sales_transactions=make_sales_series([7] * 365))
    assert values(trends.demand_trend_fit(data.sales, NOW)) == [(1, 0, 7, None, 210)]
    assert values(trends.demand_shift_detection(data.sales, NOW)) == [
        (1, day(-336), 7, 7)
    ]


@pytest.mark.parametrize("size", [3, 10**11 + 7])
def test_shift_detection_breaks_ties_by_earliest_date(given, size):
    data = given(
        sales_transactions=make_sales_series([0] * 100 + [size] * 165 + [0] * 100)
    )
    assert values(trends.demand_shift_detection(data.sales, NOW), "shift_date") == [
        day(-264)
    ]


def test_fast_mover_previous_rank_can_exceed_limit(given):
    def make_monthly_sales(month, totals):
        sale_date = date(2026, month, 28)
        return [
            {"medicine_id": n, "quantity_sold": units, "sale_date": sale_date}
            for n, units in totals.items()
        ]

    data = given(
        sales_transactions=make_monthly_sales(1, {1: 9, 2: 5, 3: 5, 4: 5})
        + make_monthly_sales(3, {3: 50, 5: 40})
    )
    ranked_df = movers.fast_mover_backfill(data.sales, days=10, limit=2).orderBy(
        "report_date", "place"
    )
    assert values(ranked_df, "medicine_id") == [1, 2, 3, 5]
    assert values(ranked_df, "previous_place") == [None, None, 3, None]


def test_classifies_all_four_demand_patterns(given):
    stable, volatile = [5, 6, 5, 6], [1, 30, 1, 1]
    sales = (
        make_sales_series(stable, 1)
        + make_sales_series(stable, 2, step=3)
        + make_sales_series(volatile, 3)
        + make_sales_series(volatile, 4, 3)
    )
    data = given(sales_transactions=sales + make_sales_series([9], 5))
    classes_df = patterns.demand_pattern_classes(data.sales, NOW).orderBy("medicine_id")
    assert values(classes_df, "pattern") == [
        "smooth",
        "intermittent",
        "erratic",
        "lumpy",
    ]


def test_bulk_order_must_exceed_ten_times_the_median(given, either_way):
    data = given(
        sales_transactions=make_sales_series([1, 2, 2, 3, 25, 26])
        + make_sales_series([1, 1, 500], 2)
    )
    assert values(patterns.bulk_orders(data.sales), "quantity_sold", "median_sold") == [
        (26, 2.5)
    ]


def test_medicine_stays_in_cohort_after_month_without_sales(given):
    data = given(
        sales_transactions=make_sales_series([2, 0, 3], 1, step=30)
        + make_sales_series([4, 0, 0], 2, step=30)
    )
    cohorts = sorted(values(patterns.launch_cohorts(data.sales)))
    assert cohorts == [("2026-03", 0, 2, 6, 1), ("2026-03", 2, 1, 3, 0.5)]


def test_ingredient_concentration_aggregates_across_doses_and_brands(given):
    products = [
        ("Amox (5mg)", "A"),
        (" AMOX (9mg)", "A"),
        ("Amox", "B"),
        ("Amox", None),
    ]
    data = given(
        medicines=[
            {"short_composition1": composition, "manufacturer_name": manufacturer}
            for composition, manufacturer in products
        ],
        sales_transactions=[{"medicine_id": n} for n in (1, 1, 2, 3, 4)],
    )
    concentration_df = patterns.ingredient_concentration(data.sales, data.medicines)
    assert values(concentration_df) == [("amox", 2, 4, "A", 0.75, 0.625)]
