"""UTC date and timestamp helpers that do not depend on the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Sunday that starts the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.dayofweek(day) - 1)


def audit_timestamp(run_time: datetime | None = None) -> Column:
    """Return the run time as a UTC string literal, identical for all rows.

    Defaults to the current time. Naive datetimes are treated as UTC.
    """
    timestamp = run_time or datetime.now(timezone.utc)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc)
    return F.lit(timestamp.strftime("%Y-%m-%d %H:%M:%S"))


def parse_audit_timestamp(text: Column) -> Column:
    """Parse an ``audit_timestamp`` string, returning null for other formats and invalid dates."""
    matches_format = text.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return F.when(matches_format, F.concat(text, F.lit("Z")).try_cast("timestamp"))
