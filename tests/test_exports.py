"""Tests for report exports and the rebuild and update pipelines that publish them."""

import csv
import random
import shutil
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException

from rxshelf.definitions import render_sql
from rxshelf.plans import exports, queries, update
from rxshelf.plans.rebuild import Rebuild, StageOrderError
from rxshelf.schemas import STORE_SCHEMAS
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.report_csv import read_report_csv, write_report_csv
from rxshelf.sources.store import Store
from tests.support import (
    NOW,
    assert_matches_sql_definition,
    assert_same_rows,
    day,
    run_duckdb_query,
    settings,
    values,
)


def get_single_file(folder):
    [path] = folder.glob("*.csv")
    return path


def latest(export_dir):
    return max(export_dir.iterdir())


def read_csv_records(path):
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def read_report_records(output_dir, name):
    if name not in exports.UNBOUNDED_REPORTS:
        return read_csv_records(output_dir / f"{name}.csv")
    parts = [
        read_csv_records(path)
        for path in sorted(latest(output_dir / name).glob("part-*.csv"))
    ]
    [header] = {tuple(part[0]) for part in parts}
    return [list(header), *(row for part in parts for row in part[1:])]


def test_csv_quoting_and_value_formatting(spark, tmp_path):
    rows = [
        (' a, "b"\\ ', 27175500.0, day(0)),
        ("NA", 0.00001234, None),
        (None, None, None),
    ]
    report_df = spark.createDataFrame(
        rows, "text string, amount double, due date"
    ).coalesce(1)
    write_report_csv(report_df, str(tmp_path), "report")
    assert (tmp_path / "report.csv").read_text() == (
        'text,amount,due\n" a, ""b""\\ ",27175500.0,2026-05-24\nNA,0.00001234,\n,,\n'
    )


def test_csv_round_trip_preserves_arbitrary_text_and_numbers(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (
            row_id,
            "".join(rng.choices('a ",\\#\t\n\ré😀\ufeff', k=rng.randint(1, 6))),
            rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30),
        )
        for row_id in range(3000)
    ]
    report_df = spark.createDataFrame(
        rows, "id long, text string, amount double"
    ).coalesce(1)
    assert sorted(values(write_report_csv(report_df, str(tmp_path), "report"))) == rows
    csv_rows = read_csv_records(tmp_path / "report.csv")[1:]
    assert [
        (int(row_id), text, float(amount)) for row_id, text, amount in csv_rows
    ] == rows


def test_reports_are_sorted_and_replaced_on_rerun(
    spark, awkward_dir, empty_dir, tmp_path
):
    reports = {
        "A3_inventory_value_by_manufacturer": render_sql(
            "stock", "inventory_value_by_manufacturer"
        ),
        "B2_sales_velocity": render_sql("demand", "sales_velocity"),
        "E2_supplier_cost_ranking": render_sql("procurement", "supplier_cost_ranking"),
    }
    (tmp_path / "notes.txt").write_text("not ours")
    for folder in (awkward_dir, empty_dir):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            exports.run_reports(
                Dataset(spark, folder).tables(), NOW, str(tmp_path), list(reports)
            )
        for name, sql in reports.items():
            expected = run_duckdb_query(folder, sql)
            expected_rows = [
                ["" if cell is None else str(cell) for cell in row]
                for row in values(expected)
            ]
            assert read_report_records(tmp_path, name) == [
                expected.column_names,
                *expected_rows,
            ]
    assert {path.stem for path in tmp_path.iterdir()} == {*reports, "notes"}


def test_skewed_supplier_ranking_is_sorted_across_part_files(spark, given, tmp_path):
    costs = random.Random(7).sample(range(1, 401), 400)
    offers = [{"unit_cost": cost} for cost in costs]
    data = given(medicines=[{}], sales_transactions=[{}], suppliers=offers)
    [name] = [
        name for name in exports.REPORTS if name.endswith("supplier_cost_ranking")
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        saved_df = exports.run_reports(data.tables(), NOW, str(tmp_path), [name])[name]
    assert len(saved_df.inputFiles()) > 1
    assert values(saved_df, "unit_cost") == sorted(costs)
    assert [float(row[3]) for row in read_report_records(tmp_path, name)[1:]] == sorted(
        costs
    )


def test_direct_parquet_read_returns_only_latest_chart_data(spark, given, tmp_path):
    for warehouses in (["Closed", "North"], ["North"]):
        data = given(inventory=[{"warehouse_location": name} for name in warehouses])
        exports.export_chart_data(
            data.medicines, data.inventory, data.sales, NOW, str(tmp_path)
        )
    assert values(spark.read.parquet(str(tmp_path)), "label") == ["North"] * 6


def test_failed_rerun_preserves_previous_report(spark, tmp_path):
    location = str(tmp_path), "report"
    with pytest.raises(FileNotFoundError, match="report report not found"):
        read_report_csv(spark, *location, spark.range(0).schema)
    write_report_csv(spark.range(3), *location)
    with pytest.raises(ArithmeticException):
        write_report_csv(spark.range(3).selectExpr("1 div id AS id"), *location)
    assert read_report_csv(spark, *location, spark.range(0).schema).count() == 3
    assert values(write_report_csv(spark.range(7, 8), *location)) == [(7,)]


def test_rejects_unknown_report_name(given, tmp_path):
    with pytest.raises(ValueError, match="no report named Z9"):
        exports.run_reports(given().tables(), NOW, str(tmp_path), ["Z9"])


def test_stock_valuation_has_one_partition_per_current_warehouse(given, tmp_path):
    current_warehouses = [
        "North",
        "north",
        "North ",
        "a/b",
        "Süd",
        "S~C3~BCd",
        "é" * 300,
    ]
    for warehouses in (["Closed"], current_warehouses):
        stock = [{"warehouse_location": name} for name in warehouses]
        data = given(medicines=[{}], inventory=stock)
        exports.export_stock_valuation(data.inventory, data.medicines, str(tmp_path))
        partition_dirs = [
            path
            for path in latest(tmp_path / "stock_valuation").iterdir()
            if path.is_dir()
        ]
        assert all(folder.name.isascii() for folder in partition_dirs)
        assert sorted(
            read_csv_records(get_single_file(folder))[1][1] for folder in partition_dirs
        ) == sorted(warehouses)


def test_rebuild_enforces_stage_order_and_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rebuild = Rebuild(
        spark, awkward_dir, str(tmp_path / "store"), str(tmp_path / "out"), NOW
    )
    with pytest.raises(StageOrderError, match="create"):
        rebuild.run_stage("load")
    assert rebuild.run(until="create") == ["create"]
    with pytest.raises(StageOrderError, match="load"):
        rebuild.run_stage("report")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(exports, "run_reports", raise_interrupted)
        rebuild.run()
    store = Store(spark, rebuild.store_dir)
    loaded_paths = store.snapshot().paths("sales_transactions")
    assert rebuild.run() == ["report"] and rebuild.run() == []
    assert store.snapshot().paths("sales_transactions") == loaded_paths
    assert_matches_sql_definition(
        rebuild.summary(), queries.rebuild_and_report, awkward_dir
    )

    next_day_rebuild = replace(rebuild, as_of=NOW + timedelta(days=1))
    assert next_day_rebuild.run(until="create") == ["create"]


def test_update_is_atomic_idempotent_and_publishes_in_place(
    given, tmp_path, monkeypatch
):
    data = given(
        medicines=[{}, {}],
        inventory=[{"stock_quantity": 1}],
        catalog_feed=[{"id": 3, "name": "New"}, {}],
        stock_feed=[{"inventory_id": 9, "medicine_id": 3, "stock_quantity": 4}],
        sales_feed=[{"transaction_id": 5}, {"transaction_id": 5, "medicine_id": 2}],
        offer_feed=[{"medicine_id": 3}, {"unit_cost": -1.0}],
        medicine_removals=[{}],
    )
    store = data.working_copy(*STORE_SCHEMAS)
    output_dir = str(tmp_path)
    alerts_path = tmp_path / "A1_low_stock_alert.csv"
    exports.run_reports(store.tables(), NOW, output_dir, [alerts_path.stem])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setitem(update._FEED_JOBS, "sales_feed", raise_interrupted)
        update.update_and_publish(data, store, output_dir, NOW)
    assert store.commits() == 1
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(exports, "run_reports", raise_interrupted)
        update.update_and_publish(data, store, output_dir, NOW)
    update.update_and_publish(data, store, output_dir, NOW)

    assert store.commits() == 2 and [df.count() for df in store.tables()] == [
        2,
        1,
        0,
        1,
    ]
    assert [
        store.read(f"{feed}_quarantine").count() for feed in ("catalog", "offer")
    ] == [1, 1]
    assert read_csv_records(alerts_path)[1:] == [
        ["3", "New", "", "North", "4", "10", "6"]
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        name if name in exports.UNBOUNDED_REPORTS else f"{name}.csv"
        for name in exports.REPORTS
    }


def test_update_matches_job_sql_definitions_applied_in_sequence(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected_dir = shutil.copytree(awkward_dir, tmp_path / "expected")
    jobs = ["merge_catalog", "merge_stock", "append_sales", "merge_offers"]
    for job, (name, schema) in zip(jobs, STORE_SCHEMAS.items()):
        job_result = run_duckdb_query(expected_dir, render_sql("plans", job))
        common_columns = [
            column for column in schema.names if column in job_result.column_names
        ]
        pq.write_table(
            job_result.select(common_columns), expected_dir / f"{name}.parquet"
        )

    data = Dataset(spark, awkward_dir)
    store = data.working_copy(*STORE_SCHEMAS)
    monkeypatch.setattr(exports, "run_reports", lambda *_: {})
    update.update_and_publish(data, store, str(tmp_path / "out"), NOW)
    for name in STORE_SCHEMAS:
        expected = run_duckdb_query(
            expected_dir, f"FROM {name} ANTI JOIN medicine_removals USING (medicine_id)"
        )
        assert_same_rows(store.read(name).select(expected.column_names), expected)
