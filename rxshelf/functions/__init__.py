"""Column expressions shared across jobs, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Other values are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value
