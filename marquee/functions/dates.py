"""Date parsing and calendar features, independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    lit,
    month,
    raise_error,
    when,
    year,
)

from marquee.functions.values import as_column

DAYS_PER_YEAR = 365

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a year-month-day string as a date. Zero-padding of the month and day is optional.

    Any other text, including surrounding whitespace or a time component, yields null, or fails the job if `strict`.
    """
    text = as_column(text).cast("string")
    parsed = when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(concat(lit("Malformed date: "), text))),
    )


def is_malformed_date(text: Column | str) -> Column:
    """Return true for non-null text that cannot be parsed as a date."""
    return as_column(text).isNotNull() & parse_date(text).isNull()


def calendar_parts(date_col: Column | str, as_of: datetime) -> dict[str, Column]:
    """Return the age in calendar years at `as_of` (negative for later years), the month and the day of the month."""
    return {
        "year_since_release": lit(as_of.year) - year(date_col),
        "month_of_year": month(date_col),
        "day_of_month": dayofmonth(date_col),
    }


def within_years_before(date_col: Column | str, as_of: datetime, years: int) -> Column:
    """Return true if the date, taken at midnight, is in the inclusive range [`as_of` - `years` * 365 days, `as_of`]."""
    start = as_of - timedelta(days=DAYS_PER_YEAR * years)
    first_day = (
        start.date() if start.time() == time.min else start.date() + timedelta(days=1)
    )
    return as_column(date_col).between(
        lit(first_day.isoformat()).cast("date"), lit(f"{as_of:%Y-%m-%d}").cast("date")
    )
