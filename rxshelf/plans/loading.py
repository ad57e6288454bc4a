"""Load the store from a catalog export, routing invalid rows to reject tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.catalog.cleaning import validate_catalog
from rxshelf.functions.draws import DEFAULT_SEED
from rxshelf.operators.joins import materialize_and_broadcast_if_small
from rxshelf.operators.parallel import map_concurrently, run_concurrently
from rxshelf.operators.selection import sum_by, union_all
from rxshelf.plans.derived import invalidate_derived_tables
from rxshelf.plans.tables import SORT_COLUMNS, clear_tables, apply_storage_layout
from rxshelf.quality import constraints
from rxshelf.quality.audits import count_rows, table_row_counts
from rxshelf.quality.rules import first_violation_reason, row_rules, unknown_medicines
from rxshelf.schemas import CHILD_TABLES, MEDICINES, STORE_SCHEMAS, get_primary_key
from rxshelf.sources import files
from rxshelf.sources.catalog_csv import read_catalog_csv
from rxshelf.sources.store import PARTITION_COLUMN, Snapshot, Transaction
from rxshelf.synthesis import generators


def rejects_table_name(table_name: str) -> str:
    """Return the name of the table holding the rows rejected by a core table's last load."""
    return f"rejected_{table_name}"


def load_catalog_csv(tx: Transaction, csv_path: str) -> None:
    """Overwrite the catalog from a CSV export, writing invalid lines to the reject table.

    Raises ConstraintError if existing stock, sales or offers would be orphaned; `reload_store`
    routes such rows to the reject tables instead.
    """
    catalog = validate_catalog(read_catalog_csv(tx.spark, csv_path))
    for name in CHILD_TABLES:
        if name in tx and tx.paths(name):
            orphans = constraints.check_foreign_key(tx.read(name), catalog.medicines)
            constraints.raise_on_violations(
                constraints.combine_table_checks(name, orphans)
            )
    tx.create("medicines", MEDICINES)
    outputs = {
        "medicines": catalog.medicines,
        rejects_table_name("medicines"): catalog.rejects,
    }
    map_concurrently(tx.spark, outputs, lambda table: tx.replace(table, outputs[table]))
    invalidate_derived_tables(tx, "medicines")


def reload_store(
    tx: Transaction,
    csv_path: str,
    inventory: DataFrame,
    sales: DataFrame,
    suppliers: DataFrame,
) -> None:
    """Overwrite all four tables of an existing store, validating against a new catalog export.

    Invalid keys are found first, from the key columns alone. There are usually few, so they can be
    broadcast to avoid shuffling the full rows.
    """
    tx.require(*STORE_SCHEMAS)
    files.require(tx.spark, csv_path, "catalog CSV")
    clear_tables(tx)
    child_dfs = dict(zip(CHILD_TABLES, (inventory, sales, suppliers)))

    def find_duplicates(name: str) -> DataFrame:
        return _prepare_rejected_keys(
            constraints.find_duplicate_keys(child_dfs[name], get_primary_key(name)),
            "repeated_key",
        )

    _, duplicate_keys = run_concurrently(
        tx.spark,
        lambda: load_catalog_csv(tx, csv_path),
        lambda: map_concurrently(tx.spark, child_dfs, find_duplicates),
    )
    map_concurrently(
        tx.spark,
        child_dfs,
        lambda name: _load_child_table(tx, name, child_dfs[name], duplicate_keys[name]),
    )


def seed_store(
    tx: Transaction,
    csv_path: str,
    as_of: datetime,
    n_active: int | None = generators.ACTIVE_MEDICINE_COUNT,
    seed: int = DEFAULT_SEED,
) -> None:
    """Populate a store from a catalog export, generating synthetic stock, sales and offers.

    Sales and offers cover the same sample of `n_active` medicines, or all if it is None.
    """
    clear_tables(tx)
    load_catalog_csv(tx, csv_path)
    medicines = tx.read("medicines")
    table_generators = {
        "inventory": partial(generators.generate_inventory, medicines, as_of),
        "sales_transactions": partial(
            generators.generate_sales, medicines, as_of, n_active
        ),
        "suppliers": partial(generators.generate_suppliers, medicines, n_active),
    }

    def seed_table(name: str) -> None:
        tx.drop(rejects_table_name(name))
        written = tx.append(
            name, apply_storage_layout(name, table_generators[name](seed=seed))
        )
        constraints.raise_on_violations(
            constraints.validate_table(name, written, medicines)
        )

    map_concurrently(tx.spark, table_generators, seed_table)


def summarize_load(store: Snapshot) -> DataFrame:
    """Return each core table's row and medicine counts, and `rejected_rows` from its last load."""
    rejects = {
        name: (
            store.read(rejects_table_name(name))
            if rejects_table_name(name) in store
            else store.spark.range(0)
        )
        for name in STORE_SCHEMAS
    }
    counts = [table_row_counts(store.tables()), count_rows(rejects, "rejected_rows")]
    return sum_by(union_all(counts), "table_name")


def _prepare_rejected_keys(keys: DataFrame, reason: str) -> DataFrame:
    """Materialize the keys for a join, adding the rejection reason in a column of that name."""
    return materialize_and_broadcast_if_small(keys.withColumn(reason, F.lit(reason)))


def _load_child_table(
    tx: Transaction, name: str, rows: DataFrame, duplicate_keys: DataFrame
) -> None:
    """Write a child table and its rejects in a single pass over the full rows."""
    unknown_ids = unknown_medicines(rows, tx.read("medicines")).drop("count")
    reason = F.coalesce(
        first_violation_reason(row_rules(name, rows)),
        "unknown_medicine",
        "repeated_key",
    )
    validated = (
        rows.join(
            _prepare_rejected_keys(unknown_ids, "unknown_medicine"),
            "medicine_id",
            "left",
        )
        .join(duplicate_keys, get_primary_key(name), "left")
        .select(*STORE_SCHEMAS[name].names, reason.alias("reason"))
    )
    target_table = F.when(F.isnull("reason"), name).otherwise(rejects_table_name(name))
    sort_cols = (
        [PARTITION_COLUMN, SORT_COLUMNS[name]]
        if name in SORT_COLUMNS
        else [PARTITION_COLUMN]
    )
    routed = validated.withColumn(PARTITION_COLUMN, target_table).sortWithinPartitions(
        sort_cols
    )
    tx.replace_several(
        {name: STORE_SCHEMAS[name], rejects_table_name(name): validated.schema}, routed
    )
