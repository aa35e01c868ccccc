"""As-of (point-in-time) join between facts and entity history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.ordered import previous, add_window_aggregates


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    *,
    key: str,
    at: str,
    since: str,
    tie: str,
    into: str
) -> DataFrame:
    """Join each fact to the latest history row with the same key and `since <= at`.

    The match is added as the struct column `into`, which is null if there is none. Timestamp ties
    are broken by the highest `tie`. Both tables are unioned into one timeline per key, which
    avoids join fan-out regardless of their size.
    """
    payload = F.struct(*(name for name in history.columns if name != key))
    events = history.dropna(subset=[key, since]).select(
        key, F.col(since).alias(at), F.col(tie).alias("_tie"), payload.alias("_event")
    )
    timeline = facts.unionByName(events, allowMissingColumns=True).withColumn(
        "_is_fact", F.col("_event").isNull()
    )
    filled = add_window_aggregates(
        timeline, [key], [at, "_is_fact", "_tie"], **{into: previous(F.col("_event"))}
    )
    return filled.filter("_is_fact").select(*facts.columns, into)
