"""Row-level validation rules for the store tables, shared by table and feed checks."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import is_finite
from rxshelf.functions.dates import SEASONS, parse_iso_date
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.schemas import STORE_SCHEMAS

# Columns that must be finite and non-negative, mapped to their rejection reason.
_NON_NEGATIVE_REASONS = {
    "stock_quantity": "bad_stock",
    "reorder_level": "bad_reorder_level",
    "lead_time_days": "bad_lead_time",
    "unit_cost": "bad_cost",
}

_IS_UNKNOWN_COLUMN = "_is_unknown"


class Rule(NamedTuple):
    """A single-column constraint. A row violates it when `broken` is true; a null result passes."""

    kind: str
    column: str
    reason: str
    broken: Column


def not_null_rules(columns: Iterable[str]) -> list[Rule]:
    """Return a not-null rule for each column."""
    return [Rule("not_null", name, "missing_field", F.isnull(name)) for name in columns]


def row_rules(table_name: str, rows: DataFrame) -> list[Rule]:
    """Return the store table's rules that apply to the columns of `rows`, most basic first."""
    dtypes = dict(rows.dtypes)
    required = (field.name for field in STORE_SCHEMAS[table_name] if not field.nullable)
    rules = not_null_rules(name for name in required if name in dtypes)
    rules += [
        Rule("range", name, reason, (F.col(name) < 0) | ~is_finite(name))
        for name, reason in _NON_NEGATIVE_REASONS.items()
        if name in dtypes
    ]
    if "quantity_sold" in dtypes:
        rules.append(
            Rule("range", "quantity_sold", "bad_quantity", F.col("quantity_sold") <= 0)
        )
    if "season" in dtypes:
        rules.append(
            Rule("domain", "season", "bad_season", ~F.col("season").isin(*SEASONS))
        )
    if dtypes.get("sale_date") == "string":
        is_invalid_date = (
            F.isnotnull("sale_date") & parse_iso_date("sale_date").isNull()
        )
        rules.append(Rule("iso_date", "sale_date", "bad_date", is_invalid_date))
    return rules


def unknown_medicines(rows: DataFrame, medicines: DataFrame) -> DataFrame:
    """Return each `medicine_id` in `rows` that is missing from the catalog, with its `count`."""
    return (
        rows.groupBy("medicine_id")
        .count()
        .dropna()
        .join(medicines, "medicine_id", "left_anti")
    )


def find_unknown_medicine_ids(rows: DataFrame, medicines: DataFrame) -> DataFrame:
    """Materialize the `unknown_medicines` IDs and broadcast them if small, as they usually are.

    Pass the result as `unknown` to reuse it across multiple checks of the same rows.
    """
    flag = F.lit(True).alias(_IS_UNKNOWN_COLUMN)
    return materialize_and_broadcast_if_small(
        unknown_medicines(rows, medicines).select("medicine_id", flag)
    )


def with_catalog_check(
    rows: DataFrame, medicines: DataFrame, unknown: DataFrame | None = None
) -> tuple[DataFrame, Rule]:
    """Return the rows with an unknown-medicine flag, and the foreign key rule that checks it.

    The `unknown` IDs are computed eagerly unless passed in from `find_unknown_medicine_ids`.
    """
    if unknown is None:
        unknown = find_unknown_medicine_ids(rows, medicines)
    rule = Rule(
        "foreign_key", "medicine_id", "unknown_medicine", F.col(_IS_UNKNOWN_COLUMN)
    )
    return lookup_join(rows, unknown, "medicine_id", "left"), rule


def first_violation_reason(rules: Iterable[Rule]) -> Column:
    """Return the reason for the first rule a row violates, or null if it passes all of them."""
    return F.coalesce(*(F.when(rule.broken, rule.reason) for rule in rules))


def with_rejection_reason(
    table_name: str,
    rows: DataFrame,
    medicines: DataFrame,
    unknown: DataFrame | None = None,
) -> DataFrame:
    """Validate rows for a child table and add a rejection `reason`, null for valid rows."""
    flagged_df, fk_rule = with_catalog_check(rows, medicines, unknown)
    reason = first_violation_reason([*row_rules(table_name, rows), fk_rule])
    return flagged_df.select(*rows.columns, reason.alias("reason"))


def filter_well_formed(table_name: str, rows: DataFrame) -> DataFrame:
    """Return the rows that pass all row-level rules. Foreign keys are not checked."""
    return rows.where(first_violation_reason(row_rules(table_name, rows)).isNull())


def filter_in_catalog(
    rows: DataFrame, medicines: DataFrame, unknown: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose `medicine_id` exists in the catalog."""
    flagged_df, fk_rule = with_catalog_check(
        rows.dropna(subset="medicine_id"), medicines, unknown
    )
    return flagged_df.where(fk_rule.broken.isNull()).select(rows.columns)
