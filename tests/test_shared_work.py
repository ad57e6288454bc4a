"""Tests for jobs that share table scans, covering scan counts and result equivalence."""

import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from rxshelf.demand.totals import calendar_sales
from rxshelf.plans import exports, feeds
from rxshelf.plans.numbering import record_max_id, with_new_ids
from rxshelf.procurement.offers import supplier_cost_ranking
from rxshelf.quality import rules
from tests.support import NOW, assert_same_rows, day, physical_plan, values


@pytest.fixture
def untidy(given):
    """Build synthetic tables with nulls, duplicates, orphan keys and season/date mismatches."""
    rng = random.Random(8)
    sales = [
        {
            "medicine_id": rng.choice([None, None, 1, 1, 1, 60, 60, *range(1, 50)]),
            "sale_date": rng.choice([None, *map(day, range(-120, 10, 9))]),
            "quantity_sold": rng.choice([None, -1, 0, 2, 3, 5, 8, rng.randrange(200)]),
            "season": rng.choice([None, "Summer", "Spring", "Autumn"]),
        }
        for _ in range(1500)
    ]
    return given(
        medicines=[
            {"medicine_id": n, "name": f"Item {n}"} for n in [None, 1, 7, *range(1, 45)]
        ],
        sales_transactions=sales + sales[:100],
        suppliers=[{"medicine_id": n % 50, "unit_cost": n % 7} for n in range(150)],
    ).tables()


def with_scan_counter(tables):
    """Return instrumented tables and a function that reports the number of sales table scans."""
    rows_read = tables.sales.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sales = tables.sales.mapInArrow(count_rows, tables.sales.schema)
    return tables._replace(sales=sales), lambda: rows_read.value / tables.sales.count()


def find_report_by_suffix(suffix):
    [name] = [name for name in exports.REPORTS if name.endswith(suffix)]
    return name


def test_shared_charts_add_no_scans_and_match_standalone_export(untidy, tmp_path):
    tables, get_scan_count = with_scan_counter(untidy)
    _, charts = exports.export_reports_and_charts(tables, NOW, str(tmp_path / "both"))
    assert get_scan_count() == 4
    standalone = exports.export_chart_data(*untidy[:3], NOW, str(tmp_path / "alone"))
    for name in exports.CHARTS:
        assert_same_rows(charts[name], standalone[name], ordered=True)


@pytest.mark.parametrize("quantities", [[], [None] * 4 + [5] * 8])
def test_shared_charts_handle_empty_sales_ties_and_null_quantities(
    given, tmp_path, quantities
):
    sales = [
        {"medicine_id": n, "quantity_sold": units}
        for n, units in enumerate(quantities, 1)
    ]
    medicines = [{"name": f"Item {n}" if n else ""} for n in range(12)]
    tables = given(medicines=medicines, sales_transactions=sales).tables()
    shared_inputs = exports.ReportInputs(tables, NOW, [])
    charts = exports.export_chart_data(
        *tables[:3], NOW, str(tmp_path / "shared"), shared_inputs
    )
    standalone = exports.export_chart_data(*tables[:3], NOW, str(tmp_path / "alone"))
    assert charts["top10_fast_movers"].count() == min(len(sales), 10)
    for name in exports.CHARTS:
        assert_same_rows(charts[name], standalone[name], ordered=True)


def test_calendar_sales_row_count_is_independent_of_catalog_size(spark, given):
    sales = given(
        sales_transactions=[{"medicine_id": n} for n in [None, *range(100)]]
    ).sales
    duplicate_tracked_ids = spark.range(2).select(
        F.lit(3).cast("long").alias("medicine_id")
    )
    assert_same_rows(
        calendar_sales(sales, duplicate_tracked_ids),
        [(3, day(0), "Summer", 1, 1), (None, day(0), "Summer", 100, 100)],
    )
    assert calendar_sales(sales.limit(0), duplicate_tracked_ids).isEmpty()


@pytest.mark.parametrize(
    ("earlier", "newest", "skipped_up_to", "next_id"),
    [
        ([1, 2], [9, 9, None], 9, 10),
        ([50, None], [3], 3, 51),
        ([7], [], 0, 8),
        ([-4], [None], 0, 1),
    ],
)
def test_record_max_id_skips_lower_ids_and_finds_global_max(
    spark, given, monkeypatch, earlier, newest, skipped_up_to, next_id
):
    table_name = "sales_transactions"
    df_class = type(spark.range(0))
    plans = []
    original_first = df_class.first

    def first_spy(df):
        plans.append(physical_plan(df))
        return original_first(df)

    def make_sales_dataset(ids):
        return given(
            sales_transactions=[{"transaction_id": sale_id} for sale_id in ids]
        )

    monkeypatch.setattr(df_class, "first", first_spy)
    with make_sales_dataset(earlier).working_copy(table_name).transaction() as tx:
        tx.append(table_name, make_sales_dataset(newest).sales)
        record_max_id(tx, table_name)
        assert f"GreaterThan(transaction_id,{skipped_up_to})" in plans[-1]
        tx.create(table_name, tx.schema(table_name))
        record_max_id(tx, table_name)
        numbered = with_new_ids(tx, table_name, spark.range(1), ["id"])
    assert values(numbered, "transaction_id") == [next_id]


@pytest.mark.parametrize(
    ("job", "feed", "table", "quarantine"),
    [
        (
            feeds.append_sales,
            "sales_feed",
            "sales_transactions",
            feeds.SALES_QUARANTINE,
        ),
        (feeds.merge_stock, "stock_feed", "inventory", feeds.STOCK_QUARANTINE),
        (feeds.merge_offers, "offer_feed", "suppliers", feeds.OFFER_QUARANTINE),
    ],
)
def test_feed_is_validated_against_catalog_once(
    given, either_way, monkeypatch, job, feed, table, quarantine
):
    key = {"transaction_id": 1} if feed == "sales_feed" else {}
    messages = [
        key | {"message_id": n, "medicine_id": med_id}
        for n, med_id in enumerate([9, 1, None, 9])
    ]
    data = given(
        medicines=[{"medicine_id": med_id} for med_id in (1, 1, None)],
        **{feed: messages * 2},
    )
    store = data.working_copy("medicines", table)
    lookup_spy = Mock(wraps=rules.unknown_medicines)
    monkeypatch.setattr(rules, "unknown_medicines", lookup_spy)
    with store.transaction() as tx:
        job(tx, data.read(feed))
    assert lookup_spy.call_count == 1
    assert values(store.read(table), "medicine_id") == [1]
    assert_same_rows(
        store.read(quarantine).select("message_id", "reason"),
        [(0, "unknown_medicine"), (2, "missing_field"), (3, "unknown_medicine")],
    )
