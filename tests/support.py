"""Helpers for building small test tables and comparing query results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from rxshelf.clock import SNAPSHOT_TIME
from rxshelf.definitions import sql_definition
from rxshelf.operators.joins import MAX_BROADCAST_BYTES_SETTING
from rxshelf.operators.ordered import MAX_GROUP_ROWS_SETTING
from rxshelf.schemas import INPUT_SCHEMAS, STORE_SCHEMAS

SCHEMAS = STORE_SCHEMAS | INPUT_SCHEMAS
NOW = SNAPSHOT_TIME

# Simulate large tables in a non-UTC session: disable automatic broadcasts and force group splits.
LOW_THRESHOLD_CONF = {
    MAX_GROUP_ROWS_SETTING: "2",
    MAX_BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": "4",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def day(offset: int) -> date:
    """Return the date `offset` days after the snapshot date."""
    return NOW.date() + timedelta(offset)


def hours_after_midnight(offset: float) -> datetime:
    """Return the timestamp `offset` hours after the end of the snapshot day."""
    return NOW + timedelta(hours=12 + offset)


# Defaults for columns omitted from a test row. The first column defaults to the 1-based row number.
_DEFAULTS = {
    "medicine_id": 1,
    "name": "Alpha",
    "price_inr": 10.0,
    "is_discontinued": False,
    "stock_quantity": 100,
    "reorder_level": 10,
    "expiry_date": day(400),
    "warehouse_location": "North",
    "quantity_sold": 1,
    "sale_date": day(0),
    "season": "Summer",
    "supplier_name": "Acme",
    "lead_time_days": 5,
    "unit_cost": 4.0,
    "inventory_id": 1,
    "batch_id": 1,
    "changed_at": hours_after_midnight(0),
    "received_at": hours_after_midnight(0),
    "counted_at": hours_after_midnight(0),
    "quoted_at": hours_after_midnight(0),
    "requested_at": hours_after_midnight(0),
}
_RAW_FEED_DEFAULTS = {
    "sales_feed": {"sale_date": day(1).isoformat()},
    "catalog_feed": {"is_discontinued": "FALSE"},
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with defaults."""
    schema = pa.schema(
        (field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[name]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    defaults = _DEFAULTS | _RAW_FEED_DEFAULTS.get(name, {})
    filled_rows = [
        defaults | {schema.names[0]: row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve tables to `input_dir` as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def run_duckdb_query(input_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def values(data, *columns: str) -> list:
    """Collect a DataFrame or Arrow table as tuples, or as bare values if one column is named."""
    table = _as_arrow(data)
    column_values = [
        list(map(_normalise_cell, table[name].to_pylist()))
        for name in columns or table.column_names
    ]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert rows are equal, with a 1e-9 float tolerance. `expected` may be a list of tuples."""
    actual = values(actual)
    expected = expected if isinstance(expected, list) else values(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql_definition(
    result, query, input_dir: str, ordered: bool = False
) -> None:
    """Assert that the result's columns, types and rows match the query's SQL definition."""
    actual = _as_arrow(result)
    expected = run_duckdb_query(input_dir, sql_definition(query))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(actual, expected, ordered)


def physical_plan(df) -> str:
    """Return a DataFrame's physical plan. After `collect`, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = spark.conf.getAll
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def _as_arrow(data) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _normalise_cell(cell):
    return cell.astimezone(timezone.utc) if isinstance(cell, datetime) else cell


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple):
    """Sort by non-float values first so that rounding error cannot reorder the rows."""
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [cell for cell in row if isinstance(cell, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
