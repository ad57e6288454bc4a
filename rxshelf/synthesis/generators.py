"""Synthetic data generators. The same catalog and seed produce the same rows on any cluster."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.clock import HISTORY_DAYS, today
from rxshelf.functions.draws import DEFAULT_SEED, RowRandom, portable_uniform
from rxshelf.operators.ordered import (
    assign_ids,
    in_order,
    get_shuffle_partitions,
    total,
)
from rxshelf.quality.feeds import with_season
from rxshelf.scratch import materialize

# Parameters for the synthetic tables. Ranges are inclusive.
WAREHOUSES = ("Mumbai-WH", "Delhi-WH", "Bangalore-WH", "Chennai-WH", "Kolkata-WH")
ACTIVE_MEDICINE_COUNT = 5_000
STOCK_UNITS_RANGE = (0, 599)
REORDER_LEVEL_RANGE = (50, 199)
DAYS_SINCE_RESTOCK_RANGE = (1, 119)
DAYS_TO_EXPIRY_RANGE = (-30, 729)
UNITS_PER_SALE_RANGE = (1, 19)
LEAD_TIME_DAYS_RANGE = (2, 29)
COST_TO_PRICE_RATIO_RANGE = (0.3, 0.7)
DEFAULT_PRICE = 50.0


def sample_skus(
    medicines: DataFrame, n: int = ACTIVE_MEDICINE_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `n` medicines with the lowest random sort keys, adding a `sample_rank`.

    The same seed always selects the same medicines, and a smaller sample is a prefix of a larger
    one. The keys are uniformly distributed, so only about the lowest 2n need sorting. If that
    prefilter leaves too few rows, all medicines are sorted.
    """
    random_key = portable_uniform("medicine_id", "sample", seed)
    prefiltered = materialize(medicines.where(random_key * medicines.count() < 2 * n))
    candidates = prefiltered if prefiltered.count() >= n else medicines
    return assign_ids(candidates, "sample_rank", [random_key, "medicine_id"]).where(
        F.col("sample_rank") <= n
    )


def generate_inventory(
    medicines: DataFrame,
    as_of: datetime,
    warehouses: Sequence[str] = WAREHOUSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one inventory row per medicine, using `medicine_id` as the `inventory_id`.

    Some rows are out of stock, low on stock or expired.
    """
    rng = RowRandom("medicine_id", seed=seed)
    as_of_date = F.lit(today(as_of))
    restock_date = F.date_sub(
        as_of_date, rng.integer("restocked", *DAYS_SINCE_RESTOCK_RANGE)
    )
    return medicines.select(
        F.col("medicine_id").alias("inventory_id"),
        "medicine_id",
        rng.integer("stock", *STOCK_UNITS_RANGE).cast("long").alias("stock_quantity"),
        rng.integer("reorder", *REORDER_LEVEL_RANGE)
        .cast("long")
        .alias("reorder_level"),
        restock_date.alias("last_restocked_date"),
        F.date_add(as_of_date, rng.integer("expiry", *DAYS_TO_EXPIRY_RANGE)).alias(
            "expiry_date"
        ),
        rng.choice("warehouse", warehouses).alias("warehouse_location"),
    )


def generate_sales(
    medicines: DataFrame,
    as_of: datetime,
    n_active: int | None = ACTIVE_MEDICINE_COUNT,
    mean: int = 100,
    hot_share: float = 0.05,
    hot_factor: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a year of sales for a sample of `n_active` medicines, or for all if it is None.

    Sales counts per medicine are normally distributed around `mean`, with a minimum of 1. A random
    fraction `hot_share` of the medicines sell `hot_factor` times as often.
    """
    medicine_rng = RowRandom("medicine_id", seed=seed)
    sale_rng = RowRandom("medicine_id", "copy", seed=seed)
    base_count = F.greatest(
        medicine_rng.normal("sales") * (mean // 3) + mean, F.lit(1)
    ).cast("int")
    sale_count = base_count * F.when(
        medicine_rng.uniform("hot") < hot_share, hot_factor
    ).otherwise(1)
    active_medicines = _select_active_medicines(
        medicines.select("medicine_id"), n_active, seed
    )
    days_ago = sale_rng.integer("age", 0, HISTORY_DAYS - 1)
    sales = _replicate_rows(active_medicines, sale_count).select(
        F.col("row_id").alias("transaction_id"),
        "medicine_id",
        sale_rng.integer("units", *UNITS_PER_SALE_RANGE)
        .cast("long")
        .alias("quantity_sold"),
        F.date_sub(F.lit(today(as_of)), days_ago).alias("sale_date"),
    )
    return with_season(sales)


def generate_suppliers(
    medicines: DataFrame,
    n_active: int | None = ACTIVE_MEDICINE_COUNT,
    per_sku: int = 3,
    n_brands: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate supplier offers for the same medicines that `generate_sales` samples.

    A supplier may appear more than once for a medicine.
    """
    rng = RowRandom("medicine_id", "copy", seed=seed)
    price = F.col("price_inr")
    min_ratio, max_ratio = COST_TO_PRICE_RATIO_RANGE
    cost_ratio = rng.uniform("cost") * (max_ratio - min_ratio) + min_ratio
    supplier_name = F.format_string(
        "Vendor %d Pharma", rng.integer("vendor", 1, n_brands)
    )
    active_medicines = _select_active_medicines(
        medicines.select("medicine_id", price), n_active, seed
    )
    return _replicate_rows(active_medicines, F.lit(per_sku)).select(
        F.col("row_id").alias("supplier_id"),
        supplier_name.alias("supplier_name"),
        "medicine_id",
        rng.integer("lead", *LEAD_TIME_DAYS_RANGE).cast("long").alias("lead_time_days"),
        F.round(
            F.when(price >= 0, price).otherwise(DEFAULT_PRICE) * cost_ratio, 2
        ).alias("unit_cost"),
    )


def _select_active_medicines(
    medicines: DataFrame, n: int | None, seed: int
) -> DataFrame:
    return medicines if n is None else sample_skus(medicines, n, seed)


def _replicate_rows(medicines: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each medicine `n_copies` times, with a 1-based `copy` and a consecutive `row_id`.

    IDs come from a running total computed before the explode, which avoids sorting the much larger
    output.
    """
    with_counts = medicines.withColumn("times", n_copies).where(F.col("times") > 0)
    with_offsets = (
        in_order(with_counts, [], ["medicine_id"]).before(earlier=total("times")).rows
    )
    copies = with_offsets.repartition(
        get_shuffle_partitions(with_offsets), "medicine_id"
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    row_id = (F.col("earlier") + F.col("copy")).alias("row_id")
    return copies.select(*medicines.columns, "copy", row_id)
