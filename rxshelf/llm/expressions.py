"""Helpers for building large column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
