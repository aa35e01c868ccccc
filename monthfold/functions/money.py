"""Exact decimal arithmetic on amounts and rates."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Multiplying these types gives exactly decimal(38,10). With wider operands Spark would reduce the
# scale, and the resulting double rounding can change a result by one unit.
_MULTIPLICAND_TYPE = "decimal(26,2)"
_MULTIPLIER_TYPE = "decimal(11,8)"


def apply_rate(amount: Column, rate: Column) -> Column:
    """Compute `amount * rate` exactly, then round to whole units (half away from zero)."""
    return F.round(amount.cast(_MULTIPLICAND_TYPE) * rate.cast(_MULTIPLIER_TYPE))


def percent_to_fraction(percentage: Column) -> Column:
    """Convert a percentage to a fraction."""
    return percentage * F.lit(Decimal("0.01"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def strict_sum(value: Column | str) -> Column:
    """Sum the values in a group, propagating nulls as `+` does."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def net_total(add_cols: Sequence[str], subtract_cols: Sequence[str] = ()) -> Column:
    """Sum `add_cols` and subtract `subtract_cols`; return null if any of them is null."""
    gross = reduce(operator.add, map(F.col, add_cols))
    return reduce(operator.sub, map(F.col, subtract_cols), gross)


def convert_currency(
    rows: DataFrame, columns: Sequence[str], rate: Decimal | int
) -> DataFrame:
    """Multiply amount columns by an exchange rate, keeping two decimal places."""
    factor = F.lit(Decimal(rate))
    return rows.withColumns(
        {name: (F.col(name) * factor).cast(TOTAL_TYPE) for name in columns}
    )
