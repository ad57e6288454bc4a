"""Overflow-safe monetary arithmetic with results that don't depend on partitioning."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxshelf.functions import ColumnOrName, as_column
from rxshelf.functions.amounts import zero_if_null

_EXACT = DecimalType(18, 4)

# At this magnitude a double loses the fourth decimal place, and products could overflow a decimal.
_LARGEST_EXACT = 1e13


@dataclass(frozen=True, eq=False)
class Money:
    """An amount stored as an `exact` decimal column plus an `excess` double for oversized prices.

    A feed may send any finite price. Oversized prices fall back to double precision, while amounts
    that don't involve them stay exact. An amount is null where `exact` is null.
    """

    exact: Column
    excess: Column

    @classmethod
    def of(cls, price: ColumnOrName) -> "Money":
        """Create an amount from a price or cost, rounded to four decimal places."""
        price = as_column(price)
        is_oversized = F.abs(price) >= _LARGEST_EXACT
        exact = F.when(is_oversized, 0.0).otherwise(price).cast(_EXACT)
        return cls(exact, F.when(~is_oversized, 0.0).otherwise(price))

    @classmethod
    def held_in(cls, column: ColumnOrName) -> "Money":
        """Unpack an amount from a struct column created by `as_column`."""
        return cls(as_column(column)["exact"], as_column(column)["excess"])

    def as_column(self) -> Column:
        """Pack both parts into a struct, a valid sort key if each amount comes from one price."""
        return F.struct(self.excess.alias("excess"), self.exact.alias("exact"))

    def each(self, linear_fn: Callable[[Column], Column]) -> "Money":
        """Apply a linear operation, such as a sum, filter or scaling, to both parts."""
        return Money(linear_fn(self.exact), linear_fn(self.excess))

    def __add__(self, other: "Money") -> "Money":
        return Money(self.exact + other.exact, self.excess + other.excess)

    def __sub__(self, other: "Money") -> "Money":
        return Money(self.exact - other.exact, self.excess - other.excess)

    def __mul__(self, units: ColumnOrName | int | Decimal) -> "Money":
        return self.each(lambda part: part * as_column(units))

    def __lt__(self, other: "Money") -> Column:
        return (self - other).as_double() < 0

    def where(self, condition: Column) -> "Money":
        """Return the amount where the condition is true, and null otherwise."""
        return self.each(lambda part: F.when(condition, part))

    def total(self) -> "Money":
        """Sum the non-null amounts in a group, returning 0 if there are none."""
        return self.each(lambda part: zero_if_null(F.sum(part)))

    def as_double(self) -> Column:
        """Return the unrounded amount as a double."""
        return self.exact.cast("double") + self.excess

    def rupees(self) -> Column:
        """Return a double for reporting, rounded half away from zero to two decimal places."""
        return F.round(self.exact, 2).cast("double") + self.excess

    def share_of(self, base: "Money") -> Column:
        """Return the ratio of this amount to `base`, or null if `base` is 0."""
        return F.try_divide(self.as_double(), base.as_double())


def value_of(units: ColumnOrName, price: ColumnOrName) -> Money:
    """Multiply units by price. The result is null if the price is null."""
    return Money.of(price) * units
