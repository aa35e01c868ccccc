"""Streaming job that computes pay ratings from payroll rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from monthfold.plans.payroll.ratings import RATINGS, rate_pay
from monthfold.plans.payroll.rules import ALL_EMPLOYEES, PayRules
from monthfold.sources.store import Release, Store
from monthfold.streaming.runner import publish_batches

# Required input columns for a payroll row.
PAY_SCHEMA = "month_start date, mes string, anno string, run_empleado string, gross decimal(28,2)"


def start_pay_ratings_stream(
    pay: DataFrame,
    store: Store,
    rules: PayRules = ALL_EMPLOYEES,
    every: str | None = None,
) -> StreamingQuery:
    """Append a rating to `ratings` for each row whose gross pay matches a level."""

    def write_batch(release: Release, ratings_df: DataFrame) -> None:
        release.append(RATINGS, ratings_df)

    return publish_batches(
        rate_pay(pay, rules), store, "pay-ratings", write_batch, every=every
    )
