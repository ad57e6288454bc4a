"""Tests for warehouse demand, freight routes and transfer-or-buy, using hand-calculated cases."""

import random
from datetime import date

import pytest

from rxshelf.logistics import queries
from rxshelf.logistics.freight import freight_routes
from tests.support import assert_same_rows, day

RATE_COLUMNS = ["from_warehouse", "to_warehouse", "transit_days", "freight_per_unit"]
STOCK_COLUMNS = [
    "medicine_id",
    "warehouse_location",
    "stock_quantity",
    "reorder_level",
    "expiry_date",
]
OFFER_COLUMNS = ["medicine_id", "lead_time_days", "unit_cost"]


def rows(columns, *records):
    return [dict(zip(columns, row)) for row in records]


def make_fulfilment_tables(*sales):
    """Build `sales_transactions` and `sale_warehouses` from (warehouse, medicine, units[, date]).

    A sale with a null warehouse gets no `sale_warehouses` row.
    """
    return {
        "sales_transactions": rows(
            ["medicine_id", "quantity_sold", "sale_date"], *(sale[1:] for sale in sales)
        ),
        "sale_warehouses": [
            {"transaction_id": transaction_id, "warehouse_location": warehouse}
            for transaction_id, (warehouse, *_) in enumerate(sales, 1)
            if warehouse
        ],
    }


def test_monthly_sales_include_sales_without_warehouse(spark, given):
    data = given(
        medicines=[{}, {"price_inr": None}],
        inventory=rows(STOCK_COLUMNS, (1, "A"), (1, "A"), (2, "B")),
        **make_fulfilment_tables(
            ("A", 1, 3), ("A", 2, 1), (None, 1, 4), ("B", 2, 5, date(2026, 4, 30))
        ),
    )
    assert_same_rows(
        queries.warehouse_monthly_sales(spark, data.folder),
        [
            ("2026-04", "B", 5, 1, 0.0, 0, 1.0),
            ("2026-05", "A", 4, 2, 30.0, 1, 0.5),
            ("2026-05", None, 4, 1, 40.0, 0, 0.5),
        ],
    )


def test_warehouse_cover_reports_local_shortage_despite_sufficient_total_stock(
    spark, given
):
    data = given(
        inventory=rows(
            STOCK_COLUMNS,
            (1, "A", 9),
            (1, "A", 50, 0, day(0)),
            (1, "B", 5),
            (1, "D", 70),
            (2, "A", 2),
        ),
        suppliers=rows(OFFER_COLUMNS, (1, 5), (1, 9)),
        **make_fulfilment_tables(
            ("A", 1, 730), ("B", 1, 365), ("C", 1, 1), (None, 1, 999), ("A", 2, 365)
        ),
    )
    assert_same_rows(
        queries.warehouse_cover(spark, data.folder),
        [
            (1, "A", 2.0, 9, 4.5, 5, 1, 70),
            (1, "B", 1.0, 5, 5.0, 5, 0, 70),
            (1, "C", 1 / 365, 0, 0.0, 5, 1, 70),
            (2, "A", 1.0, 2, 2.0, None, None, None),
        ],
    )


def test_reorder_level_split_preserves_total_units(spark, given):
    large_qty = 2**61
    data = given(
        inventory=rows(
            STOCK_COLUMNS,
            (1, "A", 0, 4),
            (1, "D", 0, 6),
            (2, "A", 0, 9),
            (3, "A", 0, large_qty),
        ),
        **make_fulfilment_tables(
            ("A", 1, 7),
            ("B", 1, 7),
            ("C", 1, 7),
            ("A", 3, large_qty),
            ("B", 3, large_qty),
        ),
    )
    assert_same_rows(
        queries.reorder_level_split(spark, data.folder),
        [
            (1, "A", 7, 1 / 3, 4, 3),
            (1, "B", 7, 1 / 3, 0, 3),
            (1, "C", 7, 1 / 3, 0, 4),
            (1, "D", 0, 0.0, 6, 0),
            (3, "A", large_qty, 0.5, large_qty, large_qty // 2),
            (3, "B", large_qty, 0.5, 0, large_qty // 2),
        ],
    )


def test_avoidable_waste_is_capped_by_demand_at_other_warehouses(spark, given):
    data = given(
        medicines=[{}, {}],
        inventory=rows(
            STOCK_COLUMNS,
            *[
                (1, "A", 50, 0, day(10)),
                (1, "A", 80, 0, day(90)),
                (1, "B", 5, 0, day(10)),
            ],
            *[
                (1, "A", 900, 0, day(0)),
                (1, "A", 900, 0, day(91)),
                (2, "A", 50, 0, day(10)),
            ],
        ),
        **make_fulfilment_tables(("A", 1, 365), ("B", 1, 730), ("A", 2, 365)),
    )
    # In the 10 days before expiry, A sells 10 of its 50 units; A and B pooled could sell 30 of 55.
    waste_df = queries.avoidable_expiry_waste(spark, data.folder)
    assert_same_rows(waste_df, [(1, "Alpha", 40, 25, 15, 150.0)])


def test_multi_leg_route_is_kept_only_if_it_improves_on_direct_routes(spark, given):
    rates = [
        ("A", "B", 1, 0.1),
        ("B", "C", 1, 0.7),
        ("A", "C", 2, 0.8),
        ("A", "C", 2, 0.8),
    ]
    rates += [
        ("A", "C", 1, 3.0),
        ("A", "C", 9, 0.8),
        ("B", "B", 0, 0.0),
        ("B", "D", 2, 1.0),
    ]
    assert_same_rows(
        queries.freight_routes(
            spark, given(freight_rates=rows(RATE_COLUMNS, *rates)).folder
        ),
        [
            ("A", "B", 1, 0.1, 1, "1"),
            ("A", "C", 1, 3.0, 1, "5"),
            ("A", "C", 2, 0.8, 1, "3"),
            ("A", "D", 3, 1.1, 2, "1,8"),
            ("B", "C", 1, 0.7, 1, "2"),
            ("B", "D", 2, 1.0, 1, "8"),
        ],
    )


def test_routes_up_to_three_legs_match_brute_force_search(given):
    rng = random.Random(1)
    rates = [
        (*rng.choices("ABCDEF", k=2), rng.randint(0, 5), float(rng.randint(0, 6)))
        for _ in range(30)
    ]
    routes = direct_routes = [
        (*rate, 1, [rate_id]) for rate_id, rate in enumerate(rates, 1)
    ]
    for _ in range(2):
        routes = direct_routes + [
            (route[0], leg[1], *(a + b for a, b in zip(route[2:], leg[2:])))
            for route in routes
            for leg in direct_routes
            if route[1] == leg[0]
        ]
    pareto_routes = []
    for *route, rate_ids in sorted(route for route in routes if route[0] != route[1]):
        if not any(
            list(other[:2]) == route[:2] and other[3] <= route[3]
            for other in pareto_routes
        ):
            pareto_routes.append((*route, ",".join(map(str, rate_ids))))
    assert any(route[4] == 3 for route in pareto_routes)
    rates_df = given(freight_rates=rows(RATE_COLUMNS, *rates)).read("freight_rates")
    assert_same_rows(freight_routes(rates_df, max_legs=3), pareto_routes)
    with pytest.raises(ValueError, match="leg"):
        freight_routes(rates_df, max_legs=0)


def test_transfer_must_be_no_slower_and_cheaper_than_buying(spark, given, either_way):
    destinations = {1: "B", 2: "B", 3: "B", 4: "B", 5: "B", 6: "C"}
    data = given(
        medicines=[{}] * 6,
        inventory=rows(
            STOCK_COLUMNS,
            *((medicine_id, "A", 50) for medicine_id in destinations),
            *((*stock_key, 0) for stock_key in destinations.items()),
        ),
        suppliers=rows(
            OFFER_COLUMNS,
            (1, 6, 4.0),
            (2, 5, 4.0),
            (3, 1, 9.0),
            (4, 2, 3.0),
            (4, 9, 0.5),
        ),
        freight_rates=rows(RATE_COLUMNS, ("A", "B", 2, 3.0), ("A", "B", 6, 1.0)),
    )
    assert_same_rows(
        queries.transfer_or_buy(spark, data.folder).drop(
            "from_warehouse", "to_warehouse"
        ),
        [
            (1, 10, "2", 6, 10.0, 1, 6, 40.0, "transfer"),
            (2, 10, "1", 2, 30.0, 2, 5, 40.0, "transfer"),
            (3, 10, None, None, None, 3, 1, 90.0, "buy"),
            (4, 10, "1", 2, 30.0, 4, 2, 30.0, "buy"),
            (5, 10, "2", 6, 10.0, None, None, None, "transfer"),
            (6, 10, None, None, None, None, None, None, "unreachable"),
        ],
    )
