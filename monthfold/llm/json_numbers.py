"""JSON parsing with canonical number formatting, using built-in column functions.

A variant stores plain decimals of up to 38 digits exactly but rounds any other number to a double,
so 1 and 1e0 would serialise differently and long numbers would lose precision. To avoid this,
numeric literals are normalised as strings before the JSON is parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|\d[\d.eE+-]*+|[^"\d]++'
_NUMBER_PATTERN = r"^(\d+)\.?(\d*)[eE]?(.*)"
_MAX_DECIMAL_PRECISION = 38
# A double preserves this many significant digits when the decimal exponent is within this range.
_DOUBLE_DIGITS, _DOUBLE_RANGE = 15, 307


def parse_json_lossless(text: Column) -> Column:
    """Parse JSON into a variant, returning null if it is malformed or a number would lose precision."""
    parsed = F.try_parse_json(text)
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), _parse_token
    )
    normalised = F.array_join(
        F.transform(tokens, _format_token), "", null_replacement="?"
    )
    needs_normalisation = (
        text.rlike(rf"\d[eE]|[\d.]{{{_MAX_DECIMAL_PRECISION + 1}}}")
        & parsed.isNotNull()
    )
    return F.when(needs_normalisation, F.try_parse_json(normalised)).otherwise(parsed)


def _parse_token(token: Column) -> Column:
    """Split an unsigned number into significant `digits` and a `power` of ten, or else set `other`."""
    integer_part, fraction, exponent = (
        F.regexp_extract(token, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    trimmed_digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    exponent_value = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    return F.struct(
        F.when(integer_part == "", token).alias("other"),
        F.ltrim(trimmed_digits, F.lit("0")).alias("digits"),
        (exponent_value + F.length(integer_part) - F.length(trimmed_digits)).alias(
            "power"
        ),
    )


def _format_token(token: Column) -> Column:
    digits, exponent = token["digits"], token["power"]
    point_position = F.length(digits) + exponent
    fits_decimal = (
        F.greatest(F.length(digits), point_position, -exponent)
        <= _MAX_DECIMAL_PRECISION
    )
    fits_double = (F.length(digits) <= _DOUBLE_DIGITS) & (
        F.abs(point_position) < _DOUBLE_RANGE
    )

    def zeros(count: Column) -> Column:
        return F.repeat(F.lit("0"), count.cast("int"))

    fixed_point = (
        F.when(exponent >= 0, F.concat(digits, zeros(exponent)))
        .when(
            point_position <= 0, F.concat(F.lit("0."), zeros(-point_position), digits)
        )
        .otherwise(F.overlay(digits, F.lit("."), (point_position + 1).cast("int"), 0))
    )
    formatted_number = (
        F.when(digits == "", "0")
        .when(fits_decimal, fixed_point)
        .when(fits_double, F.concat(digits, F.lit("e"), exponent.cast("string")))
    )
    return F.coalesce(token["other"], formatted_number)
