"""String expressions for formatting names, messages and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, treating nulls as empty strings."""
    return F.concat_ws("", *(F.lit(part) for part in parts))


def full_name(given_name: str, first_surname: str, second_surname: str) -> Column:
    """Concatenate three name columns with spaces, keeping the spaces even if a name is null."""
    return concat_text(
        F.col(given_name), " ", F.col(first_surname), " ", F.col(second_surname)
    )


def format_plain_number(number: Column) -> Column:
    """Format a number as plain digits without trailing fractional zeros: `795000`, `400000.5`."""
    return F.regexp_replace(number.cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.when(text != "", text)
