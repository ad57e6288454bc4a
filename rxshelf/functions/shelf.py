"""Column expressions for stock levels and expiry."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxshelf import clock
from rxshelf.functions import ColumnOrName

# Expiry heat map labels, with each middle bucket's inclusive upper bound on days to expiry.
EXPIRED_BUCKET = "0_expired"
RISK_BUCKET_LIMITS = {"1_<=30d": 30, "2_31-60d": 60, "3_61-90d": 90, "4_91-180d": 180}
DISTANT_BUCKET = "5_>180d"
RISK_BUCKETS = (EXPIRED_BUCKET, *RISK_BUCKET_LIMITS, DISTANT_BUCKET)


def is_low() -> Column:
    """Check whether stock is strictly below the reorder level."""
    return F.col("stock_quantity") < F.col("reorder_level")


def is_overstocked(factor: float = 2) -> Column:
    """Check whether stock is strictly above `factor` times the reorder level."""
    return F.col("stock_quantity") > F.col("reorder_level") * factor


def units_short() -> Column:
    """Return the number of units needed to reach the reorder level."""
    return F.col("reorder_level") - F.col("stock_quantity")


def is_usable(as_of: datetime) -> Column:
    """Check whether stock is unexpired at `as_of`."""
    return F.col("expiry_date") >= clock.first_usable_expiry(as_of)


def expires_within(as_of: datetime, days: int) -> Column:
    """Check for expiry in 0 to `days` days. Compares the raw date to allow predicate pushdown."""
    return is_usable(as_of) & (F.col("expiry_date") <= clock.days_ahead(as_of, days))


def days_until(day: ColumnOrName, as_of: datetime) -> Column:
    """Return the fractional days from `as_of` to the start of a date."""
    return F.datediff(day, F.lit(clock.today(as_of))) - F.lit(
        clock.fraction_of_day(as_of)
    )


def expiry_bucket(
    days_left: Column, horizon_days: int = clock.EXPIRY_HORIZON_DAYS
) -> Column:
    """Return the bucket label for stock that expires within the horizon."""
    return (
        F.when(days_left <= 30, "0-30 days")
        .when(days_left <= 60, "31-60 days")
        .otherwise(f"61-{horizon_days} days")
    )


def risk_bucket(days_left: Column) -> Column:
    """Return the heat map bucket label for any stock, including expired stock."""
    bucket = F.when(days_left < 0, EXPIRED_BUCKET)
    for label, limit in RISK_BUCKET_LIMITS.items():
        bucket = bucket.when(days_left <= limit, label)
    return bucket.otherwise(DISTANT_BUCKET)
