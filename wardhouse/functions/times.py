"""TIMESTAMP_NTZ and TIMESTAMP arithmetic that is independent of the session time zone and daylight saving time."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def hour_boundaries_sql(start_col: str, end_col: str) -> str:
    """Return `hour_boundaries` as a SQL expression string for use in a view."""
    return f"(datediff(CAST({end_col} AS DATE), CAST({start_col} AS DATE)) * 24L + hour({end_col}) - hour({start_col}))"


def hour_boundaries(start_col: str, end_col: str) -> Column:
    """Count the hour boundaries crossed between two TIMESTAMP_NTZ columns: 10:59 to 11:01 is 1, the reverse is -1."""
    return F.expr(hour_boundaries_sql(start_col, end_col))


def resolution_hours() -> Column:
    """Return the hours from a request's creation to its closure, or null if it is still open."""
    return hour_boundaries("created_at", "closed_at")


def midnight(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ."""
    return F.lit(day).cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp")


def day_of(col_name: str) -> Column:
    """Return the date of a TIMESTAMP_NTZ column."""
    return F.col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a TIMESTAMP_NTZ or date column to the first day of the month."""
    return F.trunc(day_of(col_name), "month")


def weekday_number(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day) - 1).cast("long")


def ntz_to_micros(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since 1970-01-01 00:00, with no time zone conversion."""
    elapsed = F.col(col_name) - midnight(date(1970, 1, 1))
    # Casting an interval truncates to whole seconds, so scale the remainder by 1,000,000 to recover the microseconds.
    seconds = elapsed.cast("long")
    return seconds * 1_000_000 + (
        (elapsed - seconds.cast("interval second")) * 1_000_000
    ).cast("long")


def micros_to_ntz(micros: Column) -> Column:
    """Convert the result of `ntz_to_micros` back to a TIMESTAMP_NTZ."""
    days = floor_div(micros, MICROS_PER_DAY).cast("int")
    seconds = F.pmod(micros, F.lit(MICROS_PER_DAY)).cast("decimal(18, 0)") / 1_000_000
    return midnight(date(1970, 1, 1)) + F.make_dt_interval(days=days, secs=seconds)


def format_timestamp(timestamp: datetime | Column) -> Column:
    """Format a timezone-aware datetime or a timestamp column as ISO 8601. Columns are formatted in UTC."""
    if isinstance(timestamp, datetime):
        return F.lit(timestamp.isoformat())
    return F.concat(
        F.translate(micros_to_ntz(F.unix_micros(timestamp)).cast("string"), " ", "T"),
        F.lit("+00:00"),
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(col_name), MICROS_PER_DAY).cast("int")
    )


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(col_name), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
