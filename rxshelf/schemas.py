"""Explicit schemas for the four store tables and the raw inputs. Schemas are never inferred.

Non-nullable columns are required, and the first column of each store table is its primary key.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

MEDICINES = (
    StructType()
    .add("medicine_id", LongType(), nullable=False)
    .add("name", StringType(), nullable=False)
    .add("price_inr", DoubleType())
    .add("is_discontinued", BooleanType(), nullable=False)
    .add("manufacturer_name", StringType())
    .add("type", StringType())
    .add("pack_size_label", StringType())
    .add("short_composition1", StringType())
    .add("short_composition2", StringType())
)

INVENTORY = (
    StructType()
    .add("inventory_id", LongType(), nullable=False)
    .add("medicine_id", LongType(), nullable=False)
    .add("stock_quantity", LongType(), nullable=False)
    .add("reorder_level", LongType(), nullable=False)
    .add("last_restocked_date", DateType())
    .add("expiry_date", DateType(), nullable=False)
    .add("warehouse_location", StringType(), nullable=False)
)

SALES = (
    StructType()
    .add("transaction_id", LongType(), nullable=False)
    .add("medicine_id", LongType(), nullable=False)
    .add("quantity_sold", LongType(), nullable=False)
    .add("sale_date", DateType(), nullable=False)
    .add("season", StringType(), nullable=False)
)

SUPPLIERS = (
    StructType()
    .add("supplier_id", LongType(), nullable=False)
    .add("supplier_name", StringType(), nullable=False)
    .add("medicine_id", LongType(), nullable=False)
    .add("lead_time_days", LongType(), nullable=False)
    .add("unit_cost", DoubleType(), nullable=False)
)

CATALOG_LINES = (
    StructType()
    .add("line_id", LongType(), nullable=False)
    .add("csv_line", StringType(), nullable=False)
)

CATALOG_FEED = (
    StructType()
    .add("message_id", LongType(), nullable=False)
    .add("id", LongType())
    .add("name", StringType())
    .add("price", StringType())
    .add("is_discontinued", StringType())
    .add("manufacturer_name", StringType())
    .add("type", StringType())
    .add("pack_size_label", StringType())
    .add("short_composition1", StringType())
    .add("short_composition2", StringType())
    .add("changed_at", TimestampType(), nullable=False)
)

SALES_FEED = (
    StructType()
    .add("message_id", LongType(), nullable=False)
    .add("transaction_id", LongType())
    .add("medicine_id", LongType())
    .add("quantity_sold", LongType())
    .add("sale_date", StringType())
    .add("received_at", TimestampType(), nullable=False)
)

STOCK_FEED = (
    StructType()
    .add("message_id", LongType(), nullable=False)
    .add("inventory_id", LongType())
    .add("medicine_id", LongType())
    .add("stock_quantity", LongType())
    .add("reorder_level", LongType())
    .add("last_restocked_date", DateType())
    .add("expiry_date", DateType())
    .add("warehouse_location", StringType())
    .add("counted_at", TimestampType(), nullable=False)
)

OFFER_FEED = (
    StructType()
    .add("message_id", LongType(), nullable=False)
    .add("batch_id", LongType(), nullable=False)
    .add("supplier_name", StringType())
    .add("medicine_id", LongType())
    .add("lead_time_days", LongType())
    .add("unit_cost", DoubleType())
    .add("quoted_at", TimestampType(), nullable=False)
)

MEDICINE_REMOVALS = (
    StructType()
    .add("medicine_id", LongType())
    .add("requested_at", TimestampType(), nullable=False)
)

SALE_WAREHOUSES = (
    StructType()
    .add("transaction_id", LongType(), nullable=False)
    .add("warehouse_location", StringType(), nullable=False)
)

FREIGHT_RATES = (
    StructType()
    .add("rate_id", LongType(), nullable=False)
    .add("from_warehouse", StringType(), nullable=False)
    .add("to_warehouse", StringType(), nullable=False)
    .add("transit_days", LongType(), nullable=False)
    .add("freight_per_unit", DoubleType(), nullable=False)
)

STORE_SCHEMAS = {
    "medicines": MEDICINES,
    "inventory": INVENTORY,
    "sales_transactions": SALES,
    "suppliers": SUPPLIERS,
}

INPUT_SCHEMAS = {
    "catalog_lines": CATALOG_LINES,
    "catalog_feed": CATALOG_FEED,
    "sales_feed": SALES_FEED,
    "stock_feed": STOCK_FEED,
    "offer_feed": OFFER_FEED,
    "medicine_removals": MEDICINE_REMOVALS,
    "sale_warehouses": SALE_WAREHOUSES,
    "freight_rates": FREIGHT_RATES,
}

# Tables with a foreign key to the medicine catalog.
CHILD_TABLES = ("inventory", "sales_transactions", "suppliers")


def get_primary_key(table_name: str) -> str:
    """Return the primary key column of a store table."""
    return STORE_SCHEMAS[table_name].names[0]


class Tables(NamedTuple):
    """The four store tables. `suppliers` has one row per medicine offer, not per company."""

    medicines: DataFrame
    inventory: DataFrame
    sales: DataFrame
    suppliers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by store table name."""
        return dict(zip(STORE_SCHEMAS, self))
