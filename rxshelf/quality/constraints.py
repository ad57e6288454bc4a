"""Constraint violation counts. Each check returns `rule`, `column_name` and `violations`."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import zero_if_null
from rxshelf.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from rxshelf.operators.joins import materialize_and_broadcast_if_small, filter_by_keys
from rxshelf.operators.selection import union_all
from rxshelf.quality.rules import (
    Rule,
    first_violation_reason,
    not_null_rules,
    row_rules,
    unknown_medicines,
    with_catalog_check,
)
from rxshelf.schemas import CHILD_TABLES, Tables, get_primary_key


class ConstraintError(ValueError):
    """Raised when rows to be written violate the store's constraints."""


def check_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Count the rows that violate each rule in a single pass."""
    violation_structs = [
        _violation_struct(rule.kind, rule.column, F.count_if(rule.broken))
        for rule in rules
    ]
    return df.agg(F.array(*violation_structs).alias("findings")).select(
        F.inline("findings")
    )


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count the nulls in each of the given columns."""
    return check_rules(df, not_null_rules(columns))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Count duplicates of an integer key, excluding the first occurrence of each value."""
    return _aggregate_violations(
        _find_bitmap_words_with_duplicates(df, key),
        "primary_key",
        key,
        zero_if_null(F.sum("surplus")),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of an integer key that occur in more than one row."""
    duplicate_buckets = materialize_and_broadcast_if_small(
        _find_bitmap_words_with_duplicates(df, key)
    )
    candidates = df.select(key, bitmap_bucket(key).alias("word")).join(
        duplicate_buckets, "word", "left_semi"
    )
    return candidates.groupBy(key).count().where(F.col("count") > 1).select(key)


def check_key_conflicts(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Count the incoming rows whose key is already in `existing`."""
    conflicts = (
        incoming.groupBy(key)
        .count()
        .join(filter_by_keys(existing, incoming.select(key)), key, "left_semi")
    )
    return _aggregate_violations(
        conflicts, "stored_key", key, zero_if_null(F.sum("count"))
    )


def check_foreign_key(df: DataFrame, medicines: DataFrame) -> DataFrame:
    """Count the rows whose `medicine_id` is not in the catalog."""
    orphans = unknown_medicines(df, medicines)
    return _aggregate_violations(
        orphans, "foreign_key", "medicine_id", zero_if_null(F.sum("count"))
    )


def validate_table(table_name: str, df: DataFrame, medicines: DataFrame) -> DataFrame:
    """Count violations of each of a table's constraints, including zeros, under its `table_name`."""
    checks = [
        check_rules(df, row_rules(table_name, df)),
        check_primary_key(df, get_primary_key(table_name)),
    ]
    if table_name in CHILD_TABLES:
        checks.append(check_foreign_key(df, medicines))
    return combine_table_checks(table_name, *checks)


def validate(tables: Tables) -> DataFrame:
    """Count violations of every constraint on all four tables."""
    named_tables = tables.by_name().items()
    return union_all(
        validate_table(name, df, tables.medicines) for name, df in named_tables
    )


def constraint_report(
    sales_feed: DataFrame,
    stock_feed: DataFrame,
    offer_feed: DataFrame,
    medicines: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Count the distinct messages in the three feeds that would violate each constraint."""

    def check_feed(table_name: str, feed: DataFrame) -> DataFrame:
        checked_feed, foreign_key_rule = with_catalog_check(feed, medicines)
        rules = [*row_rules(table_name, feed), foreign_key_rule]
        return check_rules(
            checked_feed.where(first_violation_reason(rules).isNotNull()).distinct(),
            rules,
        )

    incoming_keys = sales_feed.select("message_id", "transaction_id").distinct()
    sales_checks = [
        check_feed("sales_transactions", sales_feed),
        check_primary_key(incoming_keys, "transaction_id"),
        check_key_conflicts(incoming_keys, sales, "transaction_id"),
    ]
    return union_all(
        [
            combine_table_checks("sales_feed", *sales_checks),
            combine_table_checks("stock_feed", check_feed("inventory", stock_feed)),
            combine_table_checks("offer_feed", check_feed("suppliers", offer_feed)),
        ]
    )


def combine_table_checks(table_name: str, *checks: DataFrame) -> DataFrame:
    """Union the check results and add a `table_name` column."""
    return union_all(checks).select(F.lit(table_name).alias("table_name"), "*")


def raise_on_violations(report: DataFrame) -> None:
    """Raise a ConstraintError listing the report's violated rules, if there are any."""
    error_messages = [
        f"{row.table_name}.{row.column_name} breaks {row.rule} in {row.violations} rows"
        for row in report.where(F.col("violations") > 0).collect()
    ]
    if error_messages:
        raise ConstraintError("; ".join(error_messages))


def _find_bitmap_words_with_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the bitmap buckets that contain duplicate keys.

    Each bucket (`word`) covers 64 consecutive keys; `surplus` is its number of duplicate rows.
    """
    buckets = df.dropna(subset=key).groupBy(bitmap_bucket(key).alias("word"))
    duplicate_count = F.count("*") - count_distinct_in_bucket(key)
    return buckets.agg(duplicate_count.alias("surplus")).where(F.col("surplus") > 0)


def _violation_struct(rule_kind: str, col_name: str, violation_count: Column) -> Column:
    return F.struct(
        F.lit(rule_kind).alias("rule"),
        F.lit(col_name).alias("column_name"),
        violation_count.alias("violations"),
    )


def _aggregate_violations(
    df: DataFrame, rule_kind: str, col_name: str, violation_count: Column
) -> DataFrame:
    return df.agg(
        _violation_struct(rule_kind, col_name, violation_count).alias("finding")
    ).select("finding.*")
