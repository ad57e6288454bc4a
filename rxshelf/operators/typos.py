"""Find strings within edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.operators.joins import lookup_join

TYPO_KEY_COLUMNS = ("_typo_high", "_typo_low")


def with_typo_keys(df: DataFrame, text_col: str, *blocking_keys: str) -> DataFrame:
    """Explode each row into join keys shared with strings one edit away in the same block.

    A key encodes the prefix and suffix around one character or gap. Strings with the same key
    differ only at that position, by a substitution, insertion or deletion, so they need no
    comparison, and the number of distinct strings per key is bounded by the alphabet size. Keys
    are stored in the two `TYPO_KEY_COLUMNS` as a 128-bit hash, regardless of string length.

    An edit in one half of a string leaves the other half unchanged, so a half's per-position keys
    are only generated if another string shares the other half.
    """
    # The width is the length of the longer string in a pair: this string's length, or one more.
    width = F.col("_width")
    position = F.col("_place")
    edit_in_first_half = F.col("_in_front")
    mid = F.shiftright(width, 1)
    unchanged_half = F.when(
        edit_in_first_half, F.right(text_col, width - mid)
    ).otherwise(F.left(text_col, mid))
    halves = (
        df.withColumn(
            "_width", F.explode(F.array(F.length(text_col), F.length(text_col) + 1))
        )
        .withColumn("_in_front", F.explode(F.lit([True, False])))
        .where(width > edit_in_first_half.cast("int"))
        .withColumns(
            build_hash_key(
                TYPO_KEY_COLUMNS,
                *blocking_keys,
                width,
                edit_in_first_half,
                unchanged_half
            )
        )
    )
    shared_halves = halves.groupBy(*TYPO_KEY_COLUMNS).count().where(F.col("count") > 1)
    positions = F.when(edit_in_first_half, F.sequence(F.lit(0), mid - 1))
    positions = positions.otherwise(F.sequence(mid, width - 1))
    prefix_and_suffix = F.left(text_col, position), F.right(
        text_col, width - 1 - position
    )
    return (
        lookup_join(halves, shared_halves, TYPO_KEY_COLUMNS, "left_semi")
        .withColumn("_place", F.explode(positions))
        .withColumns(
            build_hash_key(TYPO_KEY_COLUMNS, *TYPO_KEY_COLUMNS, *prefix_and_suffix)
        )
        .select(*df.columns, *TYPO_KEY_COLUMNS)
    )


def build_hash_key(names: tuple[str, str], *cols: ColumnOrName) -> dict[str, Column]:
    """Hash `cols` into a shuffle key of two long columns. At 128 bits, collisions are negligible."""
    return {name: F.xxhash64(F.lit(name), *cols) for name in names}
