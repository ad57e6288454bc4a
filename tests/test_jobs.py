"""Tests for jobs that modify the store: idempotency, validation, late data and interruptions."""

from collections import Counter
from pathlib import Path

import pytest

from rxshelf.definitions import render_sql
from rxshelf.demand.totals import daily_sales
from rxshelf.plans import derived, feeds, loading, tables
from rxshelf.quality import constraints
from rxshelf.quality.constraints import ConstraintError, validate
from rxshelf.schemas import STORE_SCHEMAS
from rxshelf.sources.dataset import Dataset
from tests.support import (
    NOW,
    assert_same_rows,
    day,
    run_duckdb_query,
    hours_after_midnight,
    values,
)


def read_store_contents(store):
    snapshot = store.snapshot()
    return {
        name: Counter(map(repr, values(snapshot.read(name)))) for name in snapshot.names
    }


def violations(report_df):
    return {row[:3]: row[3] for row in values(report_df) if row[3]}


def run(store, job, *args):
    with store.transaction() as tx:
        return job(tx, *args)


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("1,Alpha,10\n2,Beta,NA\nx,Broken\n")
    return str(path)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (feeds.append_sales, "sales_feed"),
        (feeds.quarantine_sales, "sales_feed"),
        (feeds.merge_catalog, "catalog_feed"),
        (feeds.merge_stock, "stock_feed"),
        (feeds.merge_offers, "offer_feed"),
        (feeds.append_offer_batches, "offer_feed"),
        (tables.cascade_delete, "medicine_removals"),
    ],
)
def test_job_is_idempotent_and_does_not_modify_input(spark, awkward_dir, job, feed):
    def read_input_files():
        return {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}

    data = Dataset(spark, awkward_dir)
    original_files = read_input_files()
    store = data.working_copy(*STORE_SCHEMAS)
    before = read_store_contents(store)
    run(store, job, data.read(feed))
    after_first_run = read_store_contents(store)
    run(store, job, data.read(feed))
    assert before != after_first_run == read_store_contents(store)
    assert read_input_files() == original_files


def test_all_feeds_preserve_constraints_and_derived_table_consistency(
    spark, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    store = data.working_copy(*STORE_SCHEMAS)
    with store.transaction() as tx:
        derived.write_daily_sales(tx)
        derived.write_assortment_sketches(tx)
        feeds.append_sales(tx, data.read("sales_feed"))
        feeds.merge_stock(tx, data.read("stock_feed"))
        feeds.append_offer_batches(tx, data.read("offer_feed"))
        feeds.merge_offers(tx, data.read("offer_feed"))
        feeds.merge_catalog(tx, data.read("catalog_feed"))
        tables.cascade_delete(tx, data.read("medicine_removals"))
    assert violations(validate(store.tables())) == {}
    assert_same_rows(store.read(derived.DAILY_SALES), daily_sales(store.tables().sales))
    assert derived.ASSORTMENT_SKETCHES not in store.snapshot()

    messages_sql = render_sql("quality", "sales_messages")
    valid_counts_sql = render_sql("quality", "valid_counts")
    assert_same_rows(
        store.read(feeds.SALES_QUARANTINE).select("message_id", "reason"),
        run_duckdb_query(
            awkward_dir,
            f"SELECT message_id, fault FROM ({messages_sql}) WHERE fault IS NOT NULL",
        ),
    )
    assert_same_rows(
        store.read(feeds.STOCK_QUARANTINE).drop("reason"),
        run_duckdb_query(
            awkward_dir, f"FROM stock_feed EXCEPT FROM ({valid_counts_sql})"
        ),
    )


@pytest.mark.parametrize(
    ("job", "feed", "time", "sent", "table", "column"),
    [
        (
            feeds.merge_catalog,
            "catalog_feed",
            "changed_at",
            {"id": 1},
            "medicines",
            "name",
        ),
        (
            feeds.merge_stock,
            "stock_feed",
            "counted_at",
            {},
            "inventory",
            "stock_quantity",
        ),
        (
            feeds.merge_offers,
            "offer_feed",
            "quoted_at",
            {},
            "suppliers",
            "lead_time_days",
        ),
    ],
)
def test_merge_ignores_stale_update_in_later_run(
    given, job, feed, time, sent, table, column
):
    store = given(medicines=[{}], inventory=[{}], suppliers=[{}]).working_copy(
        *STORE_SCHEMAS
    )
    column_type = str if column == "name" else int
    for event_hour, expected in [(5, 5), (3, 5), (8, 8)]:
        message = sent | {
            "message_id": event_hour,
            time: hours_after_midnight(event_hour),
            column: column_type(event_hour),
        }
        run(store, job, given(**{feed: [message]}).read(feed))
        assert values(store.read(table), column) == [column_type(expected)]


def test_invalid_row_rejects_entire_offer_batch(given):
    offers = [
        {"batch_id": 1},
        {"batch_id": 2},
        {"batch_id": 1, "unit_cost": -1.0},
        {"batch_id": 2},
    ]
    data = given(medicines=[{}], offer_feed=offers)
    store = data.working_copy("medicines", "suppliers")
    run(store, feeds.append_offer_batches, data.read("offer_feed"))
    assert sorted(values(store.read("suppliers"), "supplier_id", "batch_id")) == [
        (1, 2),
        (2, 2),
    ]
    assert values(store.read(feeds.REJECTED_OFFER_BATCHES)) == [(1, "bad_cost", 1)]


def test_rejected_offer_batch_is_accepted_once_medicine_exists(given):
    data = given(offer_feed=[{}], catalog_feed=[{"id": 1}])
    store = data.working_copy("medicines", "suppliers")
    run(store, feeds.append_offer_batches, data.read("offer_feed"))
    assert values(store.read(feeds.REJECTED_OFFER_BATCHES)) == [
        (1, "unknown_medicine", 1)
    ]
    run(store, feeds.merge_catalog, data.read("catalog_feed"))
    run(store, feeds.append_offer_batches, data.read("offer_feed"))
    assert store.read("suppliers").count() == 1
    assert store.read(feeds.REJECTED_OFFER_BATCHES).isEmpty()


def test_late_row_for_appended_offer_batch_is_quarantined(given):
    store = given(medicines=[{}]).working_copy("medicines", "suppliers")
    for row_count in (1, 2, 2):
        run(
            store,
            feeds.append_offer_batches,
            given(offer_feed=[{}] * row_count).read("offer_feed"),
        )
    assert store.read("suppliers").count() == 1
    quarantined_rows = values(
        store.read(feeds.OFFER_QUARANTINE), "message_id", "reason"
    )
    assert quarantined_rows == [(2, "list_already_appended")]


@pytest.mark.parametrize(
    ("job", "feed", "message", "still_true"),
    [
        (feeds.merge_catalog, "catalog_feed", {"id": 1}, []),
        (feeds.merge_stock, "stock_feed", {}, [derived.MEDICINE_INGREDIENTS]),
        (feeds.merge_offers, "offer_feed", {}, [derived.MEDICINE_INGREDIENTS]),
        (feeds.append_offer_batches, "offer_feed", {}, [derived.MEDICINE_INGREDIENTS]),
        (
            feeds.append_sales,
            "sales_feed",
            {"transaction_id": 1},
            [derived.MEDICINE_INGREDIENTS],
        ),
    ],
)
def test_feed_drops_stale_derived_tables(spark, given, job, feed, message, still_true):
    data = given(medicines=[{}], **{feed: [message]})
    with data.working_copy(*STORE_SCHEMAS).transaction() as tx:
        incremental_tables = {derived.DAILY_SALES, derived.ASSORTMENT_SKETCHES}
        for name in derived.DERIVED_TABLES.keys() - incremental_tables:
            tx.create(name, spark.range(0).schema)
        job(tx, data.read(feed))
        assert [
            name for name in tx.names if name in derived.DERIVED_TABLES
        ] == still_true


def test_late_sale_rewrites_only_its_daily_sales_month_partition(given):
    late_sale = {"transaction_id": 9, "sale_date": day(-40).isoformat()}
    existing_sales = [{}, {"sale_date": day(-40)}]
    data = given(
        medicines=[{}], sales_transactions=existing_sales, sales_feed=[late_sale]
    )
    store = data.working_copy("medicines", "sales_transactions")
    run(store, derived.write_daily_sales)
    original_paths = set(store.snapshot().paths(derived.DAILY_SALES))
    run(store, feeds.append_sales, data.read("sales_feed"))
    [unchanged_path] = original_paths & set(store.snapshot().paths(derived.DAILY_SALES))
    assert unchanged_path.endswith("2026-05-01")
    assert_same_rows(
        store.read(derived.DAILY_SALES), [(1, day(0), 1, 1), (1, day(-40), 2, 2)]
    )


def test_generated_ids_start_above_high_water_mark(given):
    data = given(
        medicines=[{}, {}],
        inventory=[{"inventory_id": 50}],
        stock_feed=[
            {"inventory_id": key, "medicine_id": 2} for key in (None, 7, 7, None)
        ],
        medicine_removals=[{}],
    )
    store = data.working_copy(*STORE_SCHEMAS)
    feed_df = data.read("stock_feed")
    run(store, tables.cascade_delete, data.read("medicine_removals"))
    for _ in range(2):
        run(store, feeds.append_messages, "inventory", feed_df)
    receipts_df = store.read(feeds.receipts_table_name("inventory"))
    assert sorted(values(receipts_df)) == [(1, 51, True), (2, 7, False), (4, 52, True)]
    run(store, feeds.append_messages, "inventory", feed_df.drop("inventory_id"))
    run(
        store,
        tables.append_table,
        "inventory",
        feed_df.where("message_id < 3").drop("inventory_id"),
    )
    assert sorted(values(store.read("inventory"), "inventory_id")) == [
        7,
        51,
        52,
        53,
        54,
        55,
    ]


def test_interrupted_cascade_delete_leaves_no_orphans(given, monkeypatch):
    data = given(medicines=[{}], inventory=[{}], suppliers=[{}], medicine_removals=[{}])
    store = data.working_copy(*STORE_SCHEMAS)
    original_delete = tables.delete
    before = read_store_contents(store)

    def failing_delete(tx, name, ids):
        if name == "suppliers":
            raise InterruptedError
        original_delete(tx, name, ids)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(tables, "delete", failing_delete)
        run(store, tables.cascade_delete, data.read("medicine_removals"))
    assert read_store_contents(store) == before
    run(store, tables.cascade_delete, data.read("medicine_removals"))
    assert not any(read_store_contents(store).values())


def test_compaction_sorts_rows_into_one_folder_and_preserves_row_versions(
    spark, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    store = data.working_copy("medicines", "inventory")
    run(store, feeds.merge_stock, data.read("stock_feed"))
    run(store, tables.append_table, "inventory", data.inventory.limit(0))
    before = read_store_contents(store)
    original_paths = store.snapshot().paths("inventory")
    run(store, tables.compact_table, "inventory")
    assert (
        read_store_contents(store) == before
        and len(store.snapshot().paths("inventory")) == 1
    )
    assert store.unused_folders() == sorted(original_paths)
    expiry_dates = values(store.read("inventory"), "expiry_date")
    assert expiry_dates == sorted(expiry_dates)


def test_create_tables_handles_missing_store_and_is_idempotent(spark, store):
    for _ in range(2):
        run(store, tables.create_tables)
        for name, schema in STORE_SCHEMAS.items():
            stored_df = spark.read.parquet(*store.snapshot().paths(name))
            assert stored_df.schema == schema.toNullable() and stored_df.isEmpty()


@pytest.fixture
def faulty(given):
    return given(
        medicines=[{}, {"name": None}],
        inventory=[{}, {"stock_quantity": -1}, {"medicine_id": None}],
        sales_transactions=[
            {},
            {"transaction_id": 1},
            {"quantity_sold": 0},
            {"season": "Autumn"},
            {},
        ],
        suppliers=[{}, {"medicine_id": 404}, {"unit_cost": float("nan")}],
    )


def test_validation_counts_each_violation_once(faulty):
    assert violations(validate(faulty.tables())) == {
        ("medicines", "not_null", "name"): 1,
        ("inventory", "range", "stock_quantity"): 1,
        ("inventory", "not_null", "medicine_id"): 1,
        ("sales_transactions", "range", "quantity_sold"): 1,
        ("sales_transactions", "domain", "season"): 1,
        ("sales_transactions", "primary_key", "transaction_id"): 1,
        ("suppliers", "foreign_key", "medicine_id"): 1,
        ("suppliers", "range", "unit_cost"): 1,
    }
    null_counts_df = constraints.check_not_null(faulty.medicines, ["type"])
    assert values(null_counts_df) == [("not_null", "type", 2)]


def test_finds_duplicate_keys_across_full_int64_range(spark, either_way):
    duplicate_keys = [-(2**63), -64, -1, 63, 2**63 - 1]
    keys = [*range(-70, 70), *duplicate_keys, -(2**63), 2**63 - 1, 63, None, None]
    df = spark.createDataFrame(zip(keys), "id long")
    assert (
        sorted(values(constraints.find_duplicate_keys(df, "id"), "id"))
        == duplicate_keys
    )
    assert values(constraints.check_primary_key(df, "id"), "violations") == [6]


def test_strict_reload_preserves_existing_tables_on_constraint_violation(
    given, faulty, store
):
    valid_tables = given(medicines=[{}], inventory=[{}, {}]).tables()
    for _ in range(2):
        run(store, tables.reload_tables, valid_tables)
    with pytest.raises(
        ConstraintError, match="medicines.name breaks not_null in 1 rows"
    ):
        run(store, tables.reload_tables, faulty.tables())
    assert [df.count() for df in store.tables()] == [1, 2, 0, 0]


def test_strict_append_rejects_existing_keys_and_orphans(given):
    store = given(medicines=[{}]).working_copy(*STORE_SCHEMAS)
    incoming = given(medicines=[{"medicine_id": 2}], inventory=[{"medicine_id": 2}])
    with pytest.raises(ConstraintError, match="foreign_key"):
        run(store, tables.append_table, "inventory", incoming.inventory)
    run(
        store,
        tables.append_table,
        "medicines",
        incoming.medicines.drop("is_discontinued"),
    )
    run(store, tables.append_table, "inventory", incoming.inventory)
    with pytest.raises(ConstraintError, match="stored_key"):
        run(store, tables.append_table, "inventory", incoming.inventory)
    assert values(store.read("medicines"), "is_discontinued") == [False, False]
    assert store.read("inventory").count() == 1


def test_reload_writes_invalid_rows_to_reject_tables(faulty, store, export, either_way):
    child_tables = faulty.tables()[1:]
    with pytest.raises(FileNotFoundError, match="no table"):
        run(store, loading.reload_store, export, *child_tables)
    run(store, tables.create_tables)
    run(store, loading.reload_store, export, *child_tables)
    reasons = {
        name: sorted(values(store.read(loading.rejects_table_name(name)), "reason"))
        for name in STORE_SCHEMAS
    }
    assert reasons == {
        "medicines": ["bad_id"],
        "inventory": ["bad_stock", "missing_field"],
        "sales_transactions": [
            "bad_quantity",
            "bad_season",
            "repeated_key",
            "repeated_key",
        ],
        "suppliers": ["bad_cost", "unknown_medicine"],
    }
    assert [df.count() for df in store.tables()] == [2, 1, 1, 1]
    output_paths = [
        store.snapshot().paths(name)[0] for name in ("inventory", "rejected_inventory")
    ]
    assert Path(output_paths[0]).parent == Path(output_paths[1]).parent
    after_first_run = read_store_contents(store)
    run(store, loading.reload_store, export, *child_tables)
    assert read_store_contents(store) == after_first_run


def test_rejects_catalog_that_would_orphan_existing_rows(given, export):
    data = given(medicines=[{"medicine_id": 3}], inventory=[{"medicine_id": 3}])
    store = data.working_copy(*STORE_SCHEMAS)
    with pytest.raises(ConstraintError, match="inventory.medicine_id"):
        run(store, loading.load_catalog_csv, export)
    assert values(store.read("medicines"), "medicine_id") == [3]


def test_seeded_store_has_expected_row_counts_and_distributions(store, tmp_path):
    lines = [f"{n},Item {n},{100 if n % 2 else 'NA'}" for n in range(3000)]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    run(store, loading.seed_store, str(tmp_path / "export.csv"), NOW, 600)
    _, stock, sales, offers = (df.toPandas() for df in store.tables())

    assert sorted(stock.medicine_id) == list(range(3000))
    assert (
        stock.stock_quantity.between(0, 599).all()
        and stock.warehouse_location.nunique() == 5
    )
    assert set(stock.reorder_level) == set(range(50, 200))
    assert set(stock.last_restocked_date) == set(map(day, range(-119, 0)))
    assert set(stock.expiry_date) <= set(map(day, range(-30, 730)))

    assert sorted(sales.transaction_id) == list(range(1, len(sales) + 1))
    assert set(sales.quantity_sold) == set(range(1, 20))
    assert set(sales.sale_date) == set(map(day, range(-364, 1)))
    sales_per_medicine = sales.groupby("medicine_id").size()
    assert len(sales_per_medicine) == 600 and 95 < sales_per_medicine.median() < 107
    assert 0.02 < (sales_per_medicine > 200).mean() < 0.08

    assert Counter(offers.medicine_id) == dict.fromkeys(sales_per_medicine.index, 3)
    assert (
        set(offers.lead_time_days) == set(range(2, 30))
        and offers.supplier_name.nunique() == 50
    )
    assert (
        (offers.unit_cost / (50 + offers.medicine_id % 2 * 50)).between(0.3, 0.7).all()
    )
