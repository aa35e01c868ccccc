"""The payroll ratings table: gross pay classified as low, middle or high."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.labels import Level, classify
from monthfold.functions.periods import MONTH_COLUMN
from monthfold.functions.text import format_plain_number
from monthfold.plans.payroll.rules import PayRules

RATINGS = "ratings"


def rate_pay(detail: DataFrame, rules: PayRules) -> DataFrame:
    """Build a `rating` message for each gross pay, dropping rows below or between the levels."""
    low, middle, high = rules.levels
    levels = [Level(*rules.low_pay, low), Level(*rules.middle_pay, middle)]
    level = classify(F.col("gross"), levels, beyond=high)
    rating = F.format_string(
        rules.rating_text, format_plain_number(F.col("gross")), level
    )
    classified_df = detail.filter(level.isNotNull())
    return classified_df.select(
        MONTH_COLUMN, "mes", "anno", "run_empleado", "gross", rating.alias("rating")
    )
