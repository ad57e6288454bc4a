"""Create and write the four core tables. Any constraint violation fails the entire write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.catalog.cleaning import fill_catalog_defaults
from rxshelf.operators.joins import materialize_and_broadcast_if_small
from rxshelf.operators.parallel import map_concurrently, run_concurrently
from rxshelf.operators.selection import sum_by, union_all
from rxshelf.plans import derived
from rxshelf.plans.numbering import record_max_id, with_new_ids
from rxshelf.quality import constraints
from rxshelf.quality.audits import count_rows, table_row_counts
from rxshelf.schemas import CHILD_TABLES, STORE_SCHEMAS, Tables, get_primary_key
from rxshelf.sources.changes import delete
from rxshelf.sources.store import Snapshot, Transaction

# Rows are sorted by the date that reports filter on, so that scans skip most of each file.
SORT_COLUMNS = {"inventory": "expiry_date", "sales_transactions": "sale_date"}

# Key of the marker that records which feeds have been fully applied to the tables.
APPLIED_FEEDS = "applied_feeds"


def clear_tables(tx: Transaction) -> None:
    """Drop the core and derived tables, and recreate the core tables from their schemas."""
    tx.marks.pop(APPLIED_FEEDS, None)
    for name in derived.DERIVED_TABLES:
        tx.drop(name)
    for name, schema in STORE_SCHEMAS.items():
        tx.create(name, schema)


def create_tables(tx: Transaction) -> None:
    """Reset the store, writing each core table as one empty Parquet file with its schema."""
    clear_tables(tx)
    map_concurrently(
        tx.spark, STORE_SCHEMAS, lambda name: tx.replace(name, tx.read(name))
    )


def describe_tables(store: Snapshot) -> DataFrame:
    """Return one row per column of every table in the store, with the table's row count."""

    def describe_table(name: str) -> DataFrame:
        columns = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).cast("long").alias("ordinal"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(not field.nullable).alias("is_required"),
                F.lit(
                    name in STORE_SCHEMAS and field.name == get_primary_key(name)
                ).alias("is_key"),
            )
            for ordinal, field in enumerate(store.schema(name), start=1)
        ]
        row_count_df = store.read(name).agg(F.count("*").alias("row_count"))
        table_name = F.lit(name).alias("table_name")
        return row_count_df.select(table_name, F.inline(F.array(*columns)), "row_count")

    return union_all(map(describe_table, store.names))


def apply_storage_layout(name: str, rows: DataFrame) -> DataFrame:
    """Select a core table's columns and apply its storage sort order, without a shuffle."""
    rows = rows.select(STORE_SCHEMAS[name].names)
    return (
        rows.sortWithinPartitions(SORT_COLUMNS[name]) if name in SORT_COLUMNS else rows
    )


def append_table(tx: Transaction, name: str, rows: DataFrame) -> None:
    """Append rows to a core table, raising ConstraintError on any invalid row or duplicate key.

    Stock, sales and offers with a null or missing id are assigned one, ordered by their values.
    """
    if name in CHILD_TABLES:
        key, *value_cols = STORE_SCHEMAS[name].names
        rows = with_key_column(name, rows)
        with_ids = rows.where(F.isnotnull(key))
        rows = with_ids.unionByName(
            with_new_ids(tx, name, rows.where(F.isnull(key)), value_cols, with_ids)
        )
    rows = apply_storage_layout(name, fill_catalog_defaults(rows))
    key_conflicts = constraints.check_key_conflicts(
        rows, tx.read(name), get_primary_key(name)
    )
    report = constraints.validate_table(name, rows, tx.read("medicines"))
    constraints.raise_on_violations(
        report.unionByName(constraints.combine_table_checks(name, key_conflicts))
    )
    derived.propagate_append(tx, name, tx.append(name, rows))


def with_key_column(name: str, rows: DataFrame) -> DataFrame:
    """Add a core table's primary key as a null column if it is missing."""
    key = get_primary_key(name)
    return (
        rows if key in rows.columns else rows.withColumn(key, F.lit(None).cast("long"))
    )


def reload_tables(tx: Transaction, tables: Tables) -> None:
    """Overwrite all four tables, raising ConstraintError if the new data fails validation."""
    constraints.raise_on_violations(constraints.validate(tables))
    clear_tables(tx)
    table_dfs = tables.by_name()
    map_concurrently(
        tx.spark,
        table_dfs,
        lambda name: tx.append(name, apply_storage_layout(name, table_dfs[name])),
    )


def compact_table(tx: Transaction, name: str) -> None:
    """Compact a core table fragmented by appends and merges, without changing its rows.

    Files are range-partitioned by the date that reports filter on, if any, and then by primary key.
    """
    sort_cols = (
        [SORT_COLUMNS[name], get_primary_key(name)]
        if name in SORT_COLUMNS
        else [get_primary_key(name)]
    )
    tx.replace(
        name,
        tx.read(name).repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
    )


def cascade_delete(tx: Transaction, removals: DataFrame) -> DataFrame:
    """Delete the requested medicines along with their stock, sales, offers and derived rows.

    Returns each core table's `rows_deleted`, `rows_left` and `medicines_left`.
    """
    counts_before = count_rows(tx.tables().by_name(), "rows_deleted")
    medicine_ids = materialize_and_broadcast_if_small(
        removals.select("medicine_id").dropna().distinct()
    )

    def delete_from_table(name: str) -> None:
        record_max_id(tx, name)
        delete(tx, name, medicine_ids)

    if not medicine_ids.isEmpty():
        run_concurrently(
            tx.spark,
            lambda: map_concurrently(tx.spark, STORE_SCHEMAS, delete_from_table),
            lambda: derived.propagate_removal(tx, medicine_ids),
        )
    counts_after = table_row_counts(tx.tables()).selectExpr(
        "table_name",
        "-row_count AS rows_deleted",
        "row_count AS rows_left",
        "medicine_count AS medicines_left",
    )
    return sum_by(union_all([counts_before, counts_after]), "table_name")
