"""Dates derived from a run's single `as_of` timestamp. Reports never read the wall clock."""

from datetime import date, datetime, time, timedelta, timezone

# Timestamp of the stock snapshot, and the default `as_of` for queries over an input directory.
SNAPSHOT_TIME = datetime(2026, 5, 24, 12, tzinfo=timezone.utc)

# The first noon after the feeds end, and the default `as_of` once they have been applied.
AFTER_FEEDS_TIME = datetime(2026, 6, 22, 12, tzinfo=timezone.utc)

# Daily sales rates are averaged over this many days, including days without sales.
HISTORY_DAYS = 365

# Lookback window for recent sales and lookahead window for expiring stock.
RECENT_DAYS = 90
EXPIRY_HORIZON_DAYS = 90


def to_utc(as_of: datetime) -> datetime:
    """Convert `as_of` to UTC. Naive datetimes are assumed to be in UTC."""
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def today(as_of: datetime) -> date:
    """Return the UTC date of `as_of`."""
    return to_utc(as_of).date()


def days_ago(as_of: datetime, days: int) -> date:
    """Return the UTC date `days` days before `as_of`."""
    return today(as_of) - timedelta(days=days)


def days_ahead(as_of: datetime, days: int) -> date:
    """Return the UTC date `days` days after `as_of`."""
    return today(as_of) + timedelta(days=days)


def fraction_of_day(as_of: datetime) -> float:
    """Return the fraction of the UTC day elapsed at `as_of`, in [0, 1)."""
    midnight = datetime.combine(today(as_of), time(), timezone.utc)
    return (to_utc(as_of) - midnight) / timedelta(days=1)


def first_usable_expiry(as_of: datetime) -> date:
    """Return the earliest usable expiry date. Stock expires at the start of its expiry date."""
    return days_ahead(as_of, 1 if fraction_of_day(as_of) else 0)
