"""Test that sampling and synthetic data generation are deterministic for a given seed."""

import hashlib
import math

import pytest
import xxhash

from rxshelf.functions.dates import SEASON_MONTHS
from rxshelf.synthesis import generators, queries
from tests.support import NOW, SCHEMAS, assert_same_rows, day, run_duckdb_query, values


def compute_sample_hash(medicine_id, seed):
    return hashlib.md5(f"{seed}:sample:{medicine_id}".encode()).hexdigest()[:8]


@pytest.mark.parametrize("n", [0, 7, 500])
def test_sample_returns_first_n_skus_in_hash_order(spark, n):
    sample_df = generators.sample_skus(
        spark.range(-50, 250).toDF("medicine_id"), n, seed=9
    )
    expected = sorted(
        range(-50, 250), key=lambda medicine_id: compute_sample_hash(medicine_id, 9)
    )[:n]
    assert sorted(values(sample_df)) == list(enumerate(expected, 1))


def test_sample_has_requested_size_when_all_hashes_are_high(given):
    highest_hashes = sorted((compute_sample_hash(n, 42), n) for n in range(2000))[-100:]
    medicines_df = given(
        medicines=[{"medicine_id": n} for _, n in highest_hashes]
    ).medicines
    sample_df = generators.sample_skus(medicines_df, 5).orderBy("sample_rank")
    assert values(sample_df, "medicine_id") == [n for _, n in highest_hashes[:5]]


def test_generated_sales_depend_on_seed_but_not_partitioning(given):
    medicines_df = given(medicines=[{}] * 30).medicines

    def generate_rows(catalog, seed):
        return sorted(
            values(generators.generate_sales(catalog, NOW, n_active=10, seed=seed))
        )

    assert (
        generate_rows(medicines_df.repartition(7), 1)
        == generate_rows(medicines_df, 1)
        != generate_rows(medicines_df, 2)
    )


def bits(tag, *key_parts):
    hash_value = xxhash.xxh64_intdigest(f"42:{tag}".encode(), seed=42)
    for part in key_parts:
        hash_value = xxhash.xxh64_intdigest(
            part.to_bytes(8, "little", signed=True), seed=hash_value
        )
    return hash_value >> 32


def uniform(tag, *key_parts):
    return (bits(tag, *key_parts) + 0.5) / 2**32


def stock_by_hand(catalog):
    warehouses = ["Mumbai-WH", "Delhi-WH", "Bangalore-WH", "Chennai-WH", "Kolkata-WH"]
    return [
        (
            medicine_id,
            medicine_id,
            bits("stock", medicine_id) % 600,
            50 + bits("reorder", medicine_id) % 150,
            day(-1 - bits("restocked", medicine_id) % 119),
            day(bits("expiry", medicine_id) % 760 - 30),
            warehouses[bits("warehouse", medicine_id) % 5],
        )
        for medicine_id, _ in catalog
    ]


def sales_by_hand(catalog):
    season_by_month = {
        month: season for season, months in SEASON_MONTHS.items() for month in months
    }
    sales = []
    for medicine_id, _ in catalog:
        radius = math.sqrt(-2 * math.log(uniform("sales_radius", medicine_id)))
        normal_sample = radius * math.cos(
            math.tau * uniform("sales_angle", medicine_id)
        )
        num_sales = int(max(100 + 33 * normal_sample, 1)) * (
            3 if uniform("hot", medicine_id) < 0.05 else 1
        )
        for sale_number in range(1, num_sales + 1):
            units = 1 + bits("units", medicine_id, sale_number) % 19
            sale_date = day(-(bits("age", medicine_id, sale_number) % 365))
            sales.append(
                (
                    len(sales) + 1,
                    medicine_id,
                    units,
                    sale_date,
                    season_by_month[sale_date.month],
                )
            )
    return sales


def offers_by_hand(catalog):
    offers = []
    for medicine_id, price in catalog:
        price = 50 if price is None or price < 0 else price
        for offer_number in (1, 2, 3):
            supplier_name = (
                f"Vendor {1 + bits('vendor', medicine_id, offer_number) % 50} Pharma"
            )
            lead_time = 2 + bits("lead", medicine_id, offer_number) % 28
            unit_cost = round(
                price * (0.3 + 0.4 * uniform("cost", medicine_id, offer_number)), 2
            )
            offers.append(
                (len(offers) + 1, supplier_name, medicine_id, lead_time, unit_cost)
            )
    return offers


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("table", "query", "by_hand"),
    [
        ("inventory", queries.generate_inventory, stock_by_hand),
        ("sales_transactions", queries.generate_sales, sales_by_hand),
        ("suppliers", queries.generate_suppliers, offers_by_hand),
    ],
)
def test_generated_rows_match_reference_implementation(
    request, spark, tables, table, query, by_hand
):
    data_dir = request.getfixturevalue(tables)
    catalog = values(
        run_duckdb_query(
            data_dir, "SELECT medicine_id, price_inr FROM medicines ORDER BY ALL"
        )
    )
    generated_df = query(spark, data_dir)
    assert generated_df.schema.simpleString() == SCHEMAS[table].simpleString()
    assert_same_rows(generated_df, by_hand(catalog))
