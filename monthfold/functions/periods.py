"""Calendar month helpers. A month is represented by its first day; strings are used only for I/O."""

import re
from collections.abc import Sequence
from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column containing the first day of each row's month.
MONTH_COLUMN = "month_start"

# Duration thresholds, from zero days to a year, used to build pushdown predicates on intervals.
_SPAN_DAYS = (0, 7, 31, 184, 366)


class PeriodStyle(Enum):
    """A period string format, named after the separator between month and year."""

    COMPACT = ""
    SLASHED = "/"
    DASHED = "-"

    @property
    def _pattern(self) -> str:
        return f"(0[1-9]|1[0-2]){self.value}([0-9]{{4}})"

    def parse(self, period: str) -> date:
        """Parse a period string into the first day of its month; raise ValueError if malformed."""
        match = re.fullmatch(self._pattern, period)
        if not match:
            raise ValueError(f"period {period!r} is not written as MM{self.value}YYYY")
        return date(int(match[2]), int(match[1]), 1)

    def matches(self, period: Column) -> Column:
        """Check whether the entire string matches this format."""
        return period.rlike(rf"\A{self._pattern}\z")

    def to_month(self, period: Column) -> Column:
        """Parse a period column into the first day of its month; return null if malformed."""
        month = F.substring(period, 1, 2)
        year = F.substring(period, -4, 4)
        first_day = F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1))
        return F.when(self.matches(period), first_day)

    def to_text(self, date_col: Column) -> Column:
        """Format a date as a period string."""
        return F.date_format(date_col, f"MM{self.value}yyyy")


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def month_of(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def month_and_year(date_col: Column) -> dict[str, Column]:
    """Build the `mes` and `anno` string columns that identify the period in detail tables."""
    return {
        "mes": F.lpad(F.month(date_col).cast("string"), 2, "0"),
        "anno": F.lpad(F.year(date_col).cast("string"), 4, "0"),
    }


def in_months(date_col: Column, months: Sequence[date]) -> Column:
    """Check whether a date or timestamp is in `months`, using ranges for predicate pushdown."""
    indices = set(map(_to_month_index, months))
    next_indices = {index + 1 for index in indices}
    predicate = F.lit(False)
    for start, end in zip(
        sorted(indices - next_indices), sorted(next_indices - indices), strict=True
    ):
        predicate |= (date_col >= _month_index_to_date(start)) & (
            date_col < _month_index_to_date(end)
        )
    return predicate


def may_end_in_months(start: Column, days: Column, months: Sequence[date]) -> Column:
    """Build a conservative pre-filter that is true whenever `start + days` falls in `months`.

    A predicate on the sum of two columns cannot be pushed down, so each is compared with literals:
    an interval that starts more than n days before the range needs `days > n`, and one that starts
    more than n days after it needs `days < -n`. When the data is sorted by `start`, Parquet
    statistics can then prune row groups that contain no interval long enough to reach the range.
    """
    if not months:
        return F.lit(False)
    range_start = _month_index_to_date(_to_month_index(min(months)))
    range_end = _month_index_to_date(_to_month_index(max(months)) + 1)
    predicate = F.lit(True)
    for n in _SPAN_DAYS:
        predicate &= ((start >= range_start - n) | (days > n)) & (
            (start < range_end + n) | (days < -n)
        )
    return predicate


def _to_month_index(month: date) -> int:
    return month.year * 12 + month.month - 1


def _month_index_to_date(month_index: int) -> Column:
    # Build the date in Spark: Python cannot represent the month after the sentinel date 9999-12-31.
    year, month = divmod(month_index, 12)
    return F.make_date(F.lit(year), F.lit(month + 1), F.lit(1))
