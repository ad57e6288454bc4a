"""Test catalog ingestion, cleaning and deduplication. All names are synthetic."""

import csv
import io
import random

import pytest

from rxshelf.catalog import cleaning, duplicates, firms, queries, search
from rxshelf.functions.text import parse_flag, parse_price
from rxshelf.schemas import MEDICINES
from rxshelf.sources.catalog_csv import CSV_COLUMNS, CSV_HEADER, read_catalog_csv
from rxshelf.sources.views import register_views, run_sql
from tests.support import values


def apply(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return values(df.select(parser("text").alias("parsed")), "parsed")


def test_parse_flag_accepts_only_literal_true(spark):
    texts = ["TRUE", "true", "FALSE", "1", "yes", "", " TRUE", "TRUE\n", None]
    assert apply(spark, parse_flag, texts) == [True, True] + [False] * 7


def test_parse_price_returns_null_for_invalid_input(spark):
    texts = [
        "12.5",
        " -1.2e+02 ",
        ".5",
        "",
        "abc",
        "NaN",
        "12d",
        "1,200",
        "₹12",
        "1e999",
        "1\n",
    ]
    assert apply(spark, parse_price, texts) == [12.5, -120, 0.5] + [None] * 8


def test_missing_discontinued_column_defaults_to_false(given):
    feed_df = given(catalog_feed=[{"is_discontinued": "TRUE"}]).read("catalog_feed")
    cleaned_df = cleaning.clean_catalog_fields(feed_df.drop("is_discontinued"))
    assert values(cleaned_df, "is_discontinued", "flag_defaulted") == [(False, True)]


def test_csv_round_trip_preserves_fields(spark, tmp_path):
    rng, buffer = random.Random(4), io.StringIO()
    records = [
        [
            "".join(rng.choices('a ",\\#\t\0é😀', k=rng.randint(0, 5)))
            for _ in CSV_COLUMNS
        ]
        for _ in range(2000)
    ]
    csv.writer(buffer).writerows([CSV_COLUMNS, *records])
    (tmp_path / "export.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    raw_df = read_catalog_csv(spark, str(tmp_path / "*.csv"))
    assert sorted(values(raw_df, *CSV_COLUMNS)) == sorted(map(tuple, records))
    assert cleaning.clean_catalog(raw_df).columns == MEDICINES.names


def test_invalid_lines_get_first_matching_reject_reason(spark, tmp_path):
    # Deliberately corrupted lines.
    expected_reasons = {
        'x,"cut off': "malformed",
        '2,5" tube': "malformed",
        "3,Ten,,,,,,,,": "malformed",
        "x,NA": "bad_id",
        '5,"N/A"': "missing_name",
        "6,One": "conflicting_id",
        "06,Other": "conflicting_id",
        "7,Shifted,1,TRUE,text,NA": "conflicting_id",
        "7,Shifted,1,TRUE,NA,text": "conflicting_id",
    }
    valid_lines = ["5,Fine,1.0,true", '005,"Fine",1e0,TRUE,NA']
    (tmp_path / "export.csv").write_bytes(
        "\n".join([*expected_reasons, "", CSV_HEADER, *valid_lines]).encode()
    )
    catalog = cleaning.validate_catalog(read_catalog_csv(spark, str(tmp_path)))
    assert dict(values(catalog.rejects, "csv_line", "reason")) == expected_reasons
    assert set(values(catalog.rejects, "source_file")) == {"export.csv"}
    assert values(catalog.medicines) == [(5, "Fine", 1.0, True, *[None] * 5)]


def test_missing_csv_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="catalog CSV not found"):
        read_catalog_csv(spark, str(tmp_path / "absent.csv"))


def test_groups_fuzzy_duplicates_transitively(given):
    typo_chain = [
        {"name": "b" * n + "a" * (12 - n)}
        for n in random.Random(1).sample(range(13), 13)
    ]
    non_duplicates = [
        {"name": "a" * 12, "pack_size_label": "jar"},
        {"name": "xy"},
        {"name": "yx"},
    ]
    data = given(
        medicines=[
            *typo_chain,
            {"name": " AAAAAA aaaaaa", "manufacturer_name": " "},
            *non_duplicates,
        ]
    )
    groups_df = duplicates.duplicate_listing_groups(data.medicines)
    assert sorted(values(groups_df)) == [(n, 1, 14) for n in range(1, 15)]


def test_surplus_stock_in_duplicate_listing_covers_shortfall(given):
    data = given(
        medicines=[{"name": name} for name in ("Zolin", "Zolim", "Dexa", "DEXA")],
        inventory=[
            {"medicine_id": n, "stock_quantity": q}
            for n, q in enumerate([2, 18, 2, 17], 1)
        ],
        sales_transactions=[{}, {"medicine_id": 2}],
    )
    totals_df = duplicates.merged_listing_totals(
        data.medicines, data.inventory, data.sales
    )
    assert sorted(values(totals_df)) == [
        (1, 2, 20, 20, 2, True),
        (3, 2, 19, 20, 0, False),
    ]


NAME_VARIANTS = [
    ("Velmora Labs Ltd", 9, "Velmora Labs Ltd", "canonical"),
    ("VELMORA  LABS, LTD. ", 1, "Velmora Labs Ltd", "formatting"),
    ("Velmora Laboratories Limited", 2, "Velmora Labs Ltd", "formatting"),
    ("Vemora Labs Ltd", 3, "Velmora Labs Ltd", "typo"),
    ("Vemra Labs Ltd", 1, "Velmora Labs Ltd", "typo"),
    ("Velmona Labs Ltd", 8, "Velmona Labs Ltd", "canonical"),
    ("Velmoxa Labs Ltd", 1, "Velmora Labs Ltd", "typo"),
    ("Orrin Works Unit 1", 9, "Orrin Works Unit 1", "canonical"),
    ("Orrin Works Unit 2", 1, "Orrin Works Unit 2", "canonical"),
    ("QRS", 9, "QRS", "canonical"),
    ("QRT", 1, "QRT", "canonical"),
]


@pytest.fixture
def misspelled(given):
    listings = [
        {"manufacturer_name": name}
        for name, count, *_ in NAME_VARIANTS
        for _ in range(count)
    ]
    listings.append({"manufacturer_name": None})
    return given(
        medicines=listings,
        inventory=[{"medicine_id": n + 1} for n in range(len(listings))],
    )


def test_name_resolution_merges_rare_variants_but_not_frequent_names(
    misspelled, either_way
):
    resolved_df = firms.manufacturer_name_resolution(misspelled.medicines)
    actual = values(
        resolved_df, "manufacturer_name", "medicines", "canonical_name", "match_kind"
    )
    assert sorted(actual) == sorted(NAME_VARIANTS)


def test_supplier_name_resolution_matches_manufacturer_rules(given):
    offers = [
        {"supplier_name": name}
        for name, count, *_ in NAME_VARIANTS
        for _ in range(count)
    ]
    resolved_df = firms.supplier_name_resolution(given(suppliers=offers).suppliers)
    actual = values(
        resolved_df, "supplier_name", "offers", "canonical_name", "match_kind"
    )
    assert sorted(actual) == sorted(NAME_VARIANTS)


def test_aggregates_inventory_value_by_canonical_manufacturer(spark, misspelled):
    report_df = queries.inventory_value_by_resolved_manufacturer(
        spark, misspelled.folder
    )
    by_manufacturer = dict(
        values(report_df, "manufacturer_name", "inventory_value_inr")
    )
    assert (
        by_manufacturer["Velmora Labs Ltd"],
        by_manufacturer[None],
        len(by_manufacturer),
    ) == (17_000, 1000, 7)
    assert sum(by_manufacturer.values()) == 1000 * misspelled.inventory.count()


def test_search_matches_literally_and_ignores_only_ascii_case(given):
    names = ["50% O'Forte É", "50% o'forte é", "50x O'Forte É"]
    tables = given(
        medicines=[{"name": name, "manufacturer_name": "L"} for name in names]
    ).tables()
    assert values(
        search.search_catalog(tables, "0% o'FORTE É", "l"), "medicine_id"
    ) == [1]


def test_tables_are_queryable_as_sql_views(given):
    tables = given(medicines=[{}], suppliers=[{}, {"unit_cost": 9.0}]).tables()
    assert register_views(tables) == [
        "medicines",
        "inventory",
        "sales_transactions",
        "suppliers",
    ]
    sql = "SELECT name FROM medicines JOIN suppliers USING (medicine_id) WHERE unit_cost > :cost"
    assert values(run_sql(tables, sql, cost=5), "name") == ["Alpha"]
