"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
EPOCH_MILLIS_PATTERN = r"^(\d{1,14}|-\d{1,13})\z"
MILLIS_PER_DAY = 86_400_000


def try_parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def iso_date(day: Column | str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.date_format(day, "yyyy-MM-dd")


def feed_day(key: Column) -> Column:
    """Parse a feed key (epoch milliseconds or YYYY-MM-DD) as a date, or null if invalid."""
    return F.when(
        key.rlike(EPOCH_MILLIS_PATTERN), _millis_to_date(key.cast("bigint"))
    ).otherwise(try_parse_date(key))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _millis_to_date(F.unix_millis(instant))


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, UTC))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the Monday-to-Sunday week containing ``day``."""
    return F.trunc(day, "week")


def next_week_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return the Monday and Friday of the week after the one containing ``day``."""
    monday = F.date_add(week_start(day), 7)
    return monday, F.date_add(monday, 4)


def evaluation_time(now: datetime | None = None) -> Column:
    """Return the result timestamp: ``now`` for reproducible runs, else the query start time."""
    return F.current_timestamp() if now is None else F.lit(now)


def _millis_to_date(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY))
