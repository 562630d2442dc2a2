"""Calendar month and run time helpers. Timestamps are timezone-naive and represent UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    expr,
    lit,
    make_dt_interval,
    month,
    timestamp_add,
    unix_micros,
    year,
)

# Month label for events with a null timestamp. Sorts after every valid month.
MISSING_DATE_LABEL = "NaT"


def month_index(time_col: Column | str) -> Column:
    """Return the month as an integer index, for month arithmetic and sequences."""
    return year(time_col) * 12 + month(time_col) - 1


def month_label(index: Column | str) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return date_format(add_months(expr("DATE '0000-01-01'"), index), "yyyy-MM")


def cohort_month(time_col: Column | str = "event_time") -> Column:
    """Return the month as ``yyyy-MM``, or :data:`MISSING_DATE_LABEL` for a null timestamp."""
    return coalesce(date_format(time_col, "yyyy-MM"), lit(MISSING_DATE_LABEL))


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return ``run_time`` as a naive UTC datetime, defaulting to the current time."""
    dt = run_time or datetime.now(UTC)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return lit(resolve_run_time(dt).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(time_col: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(time_col), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 86_400
