"""Exact distinct counts of integers using 64-bit bitmaps.

`count_distinct` shuffles one row per value. IDs and day numbers tend to be consecutive, so grouping
by `bitmap_bucket` first shuffles up to 64 times fewer rows. The bucket counts can then be summed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName


def bitmap_bucket(value: ColumnOrName) -> Column:
    """Return an integer's bucket index. Each bucket covers 64 consecutive integers."""
    return F.shiftright(value, 6)


def count_distinct_in_bucket(value: ColumnOrName) -> Column:
    """Count the distinct integers in a group. All must share the same `bitmap_bucket`."""
    bit_index = F.pmod(value, F.lit(64)).cast("int")
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    )
