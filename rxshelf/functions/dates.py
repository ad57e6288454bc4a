"""Date and time expressions that are independent of the session time zone."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName, as_column

# Indian trading seasons: their months, and their length in days in a non-leap year.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4),
    "Summer": (5, 6, 7),
    "Monsoon": (8, 9, 10, 11),
}
SEASON_DAYS = {"Winter": 90, "Spring": 61, "Summer": 92, "Monsoon": 122}
SEASONS = tuple(SEASON_MONTHS)
_SEASON_BY_MONTH = {
    month: season for season, months in SEASON_MONTHS.items() for month in months
}

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def season_of(day: ColumnOrName) -> Column:
    """Return the season that a date falls in."""
    return F.element_at(
        F.lit([_SEASON_BY_MONTH[month] for month in range(1, 13)]), F.month(day)
    )


def split_by_season(first_day: date, n_days: int) -> list[tuple[str, range]]:
    """Split a period at season boundaries into (season, range of zero-based day offsets) pairs."""
    segments = []
    for season, group in groupby(
        range(n_days),
        lambda offset: _SEASON_BY_MONTH[(first_day + timedelta(offset)).month],
    ):
        offsets = list(group)
        segments.append((season, range(offsets[0], offsets[-1] + 1)))
    return segments


def clip_to_range(day_offset: Column, bounds: range) -> Column:
    """Clip a day offset to between `bounds.start` and `bounds.stop`, both inclusive."""
    return F.least(F.greatest(day_offset, F.lit(bounds.start)), F.lit(bounds.stop))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than `month_key`."""
    return F.trunc(day, "month")


def month_key(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM, which sorts chronologically."""
    return F.date_format(day, "yyyy-MM")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def next_month(day: ColumnOrName) -> Column:
    """Add one month to a date. Overflowing days roll over, so January 31 maps to early March."""
    return F.date_add(F.last_day(day), F.dayofmonth(day))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for malformed or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def next_utc_midnight(timestamp: ColumnOrName) -> Column:
    """Return the date of the first UTC midnight at or after a timestamp."""
    return F.date_add(utc_date(F.timestamp_micros(F.unix_micros(timestamp) - 1)), 1)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours elapsed between two timestamps."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
