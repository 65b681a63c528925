"""Date parsing and calendar fields.

Calendar fields are derived from the date rather than by formatting the timestamp. Formatting applies the session time
zone, which can shift a ``timestamp_ntz`` value across midnight.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: an ISO date, optionally followed by a space or T and a time.
ISO_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

# Full years within the nanosecond timestamp range. This excludes sentinel dates such as 9999-12-31.
FIRST_YEAR, LAST_YEAR = 1678, 2261

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse text as ``timestamp_ntz``, returning null for format mismatches, invalid dates and out-of-range years.

    The format is ISO unless a Spark datetime pattern such as ``dd/MM/yyyy`` is given. It is never inferred.
    """
    if pattern:
        timestamp = F.to_timestamp_ntz(text, F.lit(pattern))
        is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
        return F.when(
            is_parseable,
            F.when(extract_year(timestamp).between(FIRST_YEAR, LAST_YEAR), timestamp),
        )
    is_iso_in_range = (
        (text >= str(FIRST_YEAR))
        & (text < str(LAST_YEAR + 1))
        & text.rlike(ISO_PATTERN)
    )
    return F.when(is_iso_in_range, text.try_cast("timestamp_ntz"))


def cast_to_date(timestamp: Column) -> Column:
    return timestamp.cast("date")


def days_before(timestamp: Column, run_date: date) -> Column:
    """Return the number of calendar days from the timestamp's date to the run date."""
    return F.datediff(
        F.lit(run_date.isoformat()).cast("date"), cast_to_date(timestamp)
    ).cast("bigint")


def tenure_days(timestamp: Column, run_date: date) -> Column:
    """Return the days elapsed until the start of the run date, rounded down. Noon on the previous day gives 0."""
    is_after_midnight = timestamp > cast_to_date(timestamp).cast("timestamp_ntz")
    return days_before(timestamp, run_date) - is_after_midnight.cast("bigint")


def extract_year(timestamp: Column) -> Column:
    return F.year(cast_to_date(timestamp)).cast("bigint")


def iso_week(timestamp: Column) -> Column:
    return F.weekofyear(cast_to_date(timestamp)).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    date_col = cast_to_date(timestamp)
    return F.date_sub(date_col, F.weekday(date_col))


def day_name(timestamp: Column) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(cast_to_date(timestamp)))


def year_month(timestamp: Column) -> Column:
    """Return a month label such as ``2022-01``."""
    return F.substring(cast_to_date(timestamp).cast("string"), 1, 7)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the fact table's date parts. Uses ISO weeks but calendar years, so 2022-01-01 is week 52 of 2022."""
    date_col = cast_to_date(timestamp)
    return {
        "order_year": extract_year(timestamp),
        "order_month": F.month(date_col).cast("bigint"),
        "order_quarter": F.quarter(date_col).cast("bigint"),
        "order_week": iso_week(timestamp),
        "day_of_week": day_name(timestamp),
        "year_month": year_month(timestamp),
    }


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
