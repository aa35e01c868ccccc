"""Date and tenure expressions. Invalid values return null instead of raising an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MONTH_YEAR_PATTERN = r"\A *([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4}) *\z"
_EPOCH = date(1970, 1, 1)


def parse_date(text: Column) -> Column:
    """Parse a date such as `6-3-2011` or `06-03-2011`, allowing leading and trailing spaces."""
    iso_text = F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_text.try_cast("date"))


def same_day_years_ago(date_col: Column, run_day: date, years: int) -> Column:
    """Replace the year with `run_day.year - years`; return null if that date does not exist."""
    year = F.lit(f"{run_day.year - years:04d}")
    return F.concat(year, F.date_format(date_col, "-MM-dd")).try_cast("date")


def add_days(date_col: Column, days: Column) -> Column:
    """Add any bigint number of days to a date; return null outside the years 1 to 9999."""
    epoch_days = F.try_add(F.unix_date(date_col).cast("long"), days)
    is_in_range = epoch_days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return F.when(is_in_range, F.date_from_unix_date(epoch_days.try_cast("int")))


def completed_years(start: Column, as_of: Column) -> Column:
    """Return the whole years from `start` to `as_of`, truncated toward zero."""
    return _years_between(start, as_of).cast("long")


def nearest_years(start: Column, as_of: Column) -> Column:
    """Return the years from `start` to `as_of`, rounding six or more whole months to a year."""
    return F.round(_years_between(start, as_of)).cast("long")


def _years_between(start: Column, as_of: Column) -> Column:
    return F.months_between(as_of, start, roundOff=False).cast("long") / 12
