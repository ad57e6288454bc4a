"""Seeded random draws that depend only on a row's key.

Unlike `rand`, they come out the same however the rows are partitioned and whenever a task is
retried. Draws with different tags are independent.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName, as_column

DEFAULT_SEED = 42


def portable_uniform(key: ColumnOrName, tag: str, seed: int = DEFAULT_SEED) -> Column:
    """A share from 0 up to 1: the first 8 hex digits of the MD5 of `<seed>:<tag>:<key>`.

    Any other system can repeat this draw, but it takes many times as long as those of `Draws`.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), as_column(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / 2**32


class RowRandom:
    """The draws of the row that the integer `key` columns identify."""

    def __init__(self, *key: ColumnOrName, seed: int = DEFAULT_SEED):
        self._key = [as_column(part).cast("long") for part in key]
        self._seed = seed

    def bits(self, tag: str) -> Column:
        """32 bits: the upper half of the xxHash64 of `<seed>:<tag>` and the key."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self._seed}:{tag}"), *self._key), 32
        )

    def uniform(self, tag: str) -> Column:
        """A double strictly between 0 and 1."""
        return (self.bits(tag) + 0.5) / 2**32

    def normal(self, tag: str) -> Column:
        """A standard normal double, by the Box-Muller transform."""
        radius = F.sqrt(F.log(self.uniform(f"{tag}_radius")) * -2)
        return radius * F.cos(self.uniform(f"{tag}_angle") * math.tau)

    def integer(self, tag: str, lowest: int, highest: int) -> Column:
        """An int from `lowest` to `highest`, both included."""
        return (self.bits(tag) % (highest - lowest + 1) + lowest).cast("int")

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        """One of the options."""
        return F.element_at(F.lit(list(options)), self.integer(tag, 1, len(options)))
