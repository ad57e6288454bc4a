"""Parsing and normalization of the catalog's free-text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName, as_column
from rxshelf.functions.amounts import is_finite

# Placeholders that source exports use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

_DECIMAL_NUMBER = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_PACK_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null. Other text is returned untrimmed."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_price(text: ColumnOrName) -> Column:
    """Parse a finite decimal price, returning null (never 0) for invalid input.

    A plain cast would also accept `12d`, `NaN` and `Infinity`.
    """
    text = as_column(text)
    price = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & is_finite(price), price)


def spells(text: ColumnOrName, *words: str) -> Column:
    """Check whether text equals any of `words` (not regex-escaped), ignoring case. Never null."""
    return F.coalesce(
        as_column(text).rlike(rf"(?i)\A(?:{'|'.join(words)})\z"), F.lit(False)
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean. Only case-insensitive TRUE is true; `1`, `yes` and null are false."""
    return spells(text, "TRUE")


def squash(text: ColumnOrName) -> Column:
    """Normalize text for comparing listings: lowercase, remove spaces and treat null as empty."""
    return F.coalesce(F.replace(F.lower(text), F.lit(" ")), F.lit(""))


def ingredient_of(composition: ColumnOrName) -> Column:
    """Extract the lowercased ingredient from `Ingredient (dose)`, or null if there is none."""
    return F.nullif(F.trim(F.lower(F.substring_index(composition, "(", 1))), F.lit(""))


def pack_size(label: ColumnOrName) -> Column:
    """Extract the first number from a pack label, or null if there is none."""
    return F.regexp_extract(label, _PACK_NUMBER, 0).try_cast("double")


def pack_form(label: ColumnOrName) -> Column:
    """Remove a pack label's first number and normalize it, so all sizes of a pack compare equal."""
    return squash(F.regexp_replace(label, rf"\A([^0-9]*+){_PACK_NUMBER}", "$1"))
