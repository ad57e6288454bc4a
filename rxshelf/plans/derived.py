"""Tables derived from the four core tables and stored alongside them.

They are never stale: a job that changes a core table updates or drops them in the same commit.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from rxshelf.catalog.ingredients import medicine_ingredients
from rxshelf.catalog.search import medicine_profiles
from rxshelf.demand.sketches import daily_assortment_sketches
from rxshelf.demand.totals import daily_sales
from rxshelf.procurement.reorder import purchase_orders
from rxshelf.schemas import STORE_SCHEMAS
from rxshelf.sources.changes import delete, exclude_keys
from rxshelf.sources.partitioned import PartitionedTable
from rxshelf.sources.store import Transaction

DAILY_SALES = "daily_sales"
ASSORTMENT_SKETCHES = "assortment_sketches"
MEDICINE_INGREDIENTS = "medicine_ingredients"
MEDICINE_PROFILES = "medicine_profiles"
PURCHASE_ORDERS = "purchase_orders"

# Maps each derived table to the core tables it depends on.
DERIVED_TABLES = {
    DAILY_SALES: ["sales_transactions"],
    ASSORTMENT_SKETCHES: ["sales_transactions"],
    MEDICINE_INGREDIENTS: ["medicines"],
    MEDICINE_PROFILES: list(STORE_SCHEMAS),
    PURCHASE_ORDERS: list(STORE_SCHEMAS),
}

_DAILY_SALES_TABLE = PartitionedTable(
    DAILY_SALES,
    "medicine_id long, sale_date date, day_qty long, transactions long",
    part="trunc(sale_date, 'month')",
)


def write_medicine_ingredients(tx: Transaction) -> None:
    """Overwrite the table of each medicine's ingredients and doses."""
    tx.replace(MEDICINE_INGREDIENTS, medicine_ingredients(tx.read("medicines")))


def write_medicine_profiles(tx: Transaction, as_of: datetime) -> None:
    """Overwrite the profiles table, which has one denormalized row per medicine."""
    tx.replace(MEDICINE_PROFILES, medicine_profiles(tx.tables(), as_of))


def write_purchase_orders(tx: Transaction, as_of: datetime) -> None:
    """Overwrite the purchase orders table with order lines for all low stock."""
    medicines, inventory, sales, suppliers = tx.tables()
    tx.replace(
        PURCHASE_ORDERS, purchase_orders(inventory, medicines, sales, suppliers, as_of)
    )


def write_daily_sales(tx: Transaction) -> None:
    """Build the daily totals from the full sales log. Later appends update them incrementally."""
    _DAILY_SALES_TABLE.create(tx, daily_sales(tx.read("sales_transactions")))


def write_assortment_sketches(tx: Transaction) -> None:
    """Build the daily sketches from the full sales log. Later appends update them incrementally."""
    tx.replace(
        ASSORTMENT_SKETCHES, daily_assortment_sketches(tx.read("sales_transactions"))
    )


def invalidate_derived_tables(
    tx: Transaction, table_name: str, updated: Collection[str] = ()
) -> None:
    """Drop the tables derived from a changed core table, except those listed in `updated`."""
    for name, sources in DERIVED_TABLES.items():
        if table_name in sources and name not in updated:
            tx.drop(name)


def propagate_append(tx: Transaction, table_name: str, appended_df: DataFrame) -> None:
    """Update or drop derived tables after a core table append. Sales update only affected months."""
    if not DERIVED_TABLES.keys() & tx.names or appended_df.isEmpty():
        return
    if table_name == "sales_transactions" and ASSORTMENT_SKETCHES in tx:
        tx.append(ASSORTMENT_SKETCHES, daily_assortment_sketches(appended_df))
    if table_name == "sales_transactions" and DAILY_SALES in tx:
        _DAILY_SALES_TABLE.add(
            tx, daily_sales(appended_df), ["medicine_id", "sale_date"]
        )
    invalidate_derived_tables(
        tx, table_name, updated=[DAILY_SALES, ASSORTMENT_SKETCHES]
    )


def propagate_removal(tx: Transaction, medicine_ids: DataFrame) -> None:
    """Delete medicines from the derived tables. Sketches do not support deletes, so are dropped."""
    tx.drop(ASSORTMENT_SKETCHES)
    for name in DERIVED_TABLES.keys() & tx.names:
        if name == DAILY_SALES:
            _DAILY_SALES_TABLE.create(tx, exclude_keys(tx.read(name), medicine_ids))
        else:
            delete(tx, name, medicine_ids)
