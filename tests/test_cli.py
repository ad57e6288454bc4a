"""End-to-end CLI tests, from CSV ingestion to report generation."""

import pytest

from rxshelf.cli import main
from tests.support import day, values


@pytest.fixture
def rxshelf(spark, capsys):
    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags, "--as-of=2026-05-24T12:00"])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_end_to_end_workflow(rxshelf, given, tmp_path):
    store_dir = tmp_path / "store"
    state_dir = tmp_path / "state"
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("1,Alpha,10\n")
    input_dir = given(
        catalog_feed=[{"id": 2, "name": "Beta"}],
        stock_feed=[{"inventory_id": 77, "medicine_id": 2, "stock_quantity": 3}],
    ).folder

    assert "|medicines|1|1|0|" in rxshelf("seed", catalog_csv=csv_path, store=store_dir)
    assert "|inventory|2|2|" in rxshelf(
        "apply", "catalog", "stock", input=input_dir, store=store_dir
    )
    assert f"{store_dir}/medicines/" in rxshelf("compact", "medicines", store=store_dir)
    assert "|Beta|" in rxshelf(
        "sql", "SELECT max(name) FROM medicines", store=store_dir
    )
    rxshelf("report", "A1_low_stock_alert", store=store_dir, out=tmp_path)
    report_path = tmp_path / "A1_low_stock_alert.csv"
    assert "2,Beta,,North,3,10,7\n" in report_path.read_text()
    rxshelf("follow", "low-stock", input=input_dir, store=store_dir, state=state_dir)
    assert "|77|2|North|3|10|7|2026" in rxshelf(
        "show", "low_stock_alerts", store=state_dir
    )


def test_saves_query_result_as_parquet(spark, rxshelf, given, tmp_path):
    data = given(medicines=[{}], inventory=[{"expiry_date": day(3)}])
    rxshelf("query", "expiring_soon", input=data.folder, save=tmp_path / "soon")
    assert values(spark.read.parquet(str(tmp_path / "soon")), "days_to_expiry") == [2]


def test_missing_store_exits_with_error_message(rxshelf, tmp_path):
    with pytest.raises(SystemExit, match="has no table medicines"):
        rxshelf("report", store=tmp_path / "absent", out=tmp_path)


def test_progress_is_logged_unless_quiet(rxshelf, tmp_path, caplog):
    rxshelf("create", store=tmp_path)
    rxshelf("create", "--quiet", store=tmp_path)
    assert "made commit 1 " in caplog.text and "made commit 2 " not in caplog.text
