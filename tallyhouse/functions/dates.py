"""Date parsing and calendar attributes, independent of the session's time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    raise_error,
    weekday,
    weekofyear,
    when,
    year,
)

# An ISO date from year 1 onward, with an optional time of up to microsecond precision.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"

SATURDAY = 5


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse an ISO string as a timestamp without time zone.

    Malformed strings and invalid dates return null, or fail the job if ``strict``. The pattern
    rejects partial formats that a plain cast would accept, such as ``2024`` or ``2024-1-1``.
    """
    parsed = when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Not a date: "), text))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def date_key(date_col: Column | str) -> Column:
    """Return the yyyyMMdd integer key that joins facts to the date dimension."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_parts(date_col: Column | str, prefix: str = "") -> dict[str, Column]:
    """Return the calendar year, quarter and month."""
    return {
        f"{prefix}year": year(date_col),
        f"{prefix}quarter": quarter(date_col),
        f"{prefix}month": month(date_col),
    }


def calendar_names(date_col: Column | str) -> dict[str, Column]:
    """Return the full English month and weekday names."""
    return {
        "month_name": date_format(date_col, "MMMM"),
        "day_name": date_format(date_col, "EEEE"),
    }


def calendar_positions(date_col: Column | str) -> dict[str, Column]:
    """Return the ISO week number and day of the month."""
    return {"week_of_year": weekofyear(date_col), "day_of_month": dayofmonth(date_col)}


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col) >= SATURDAY


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing month differences across years."""
    return year(date_col) * 12 + month(date_col)
