"""Streaming ingestion and deduplication of marina summaries and readings.

Spark's built-in deduplication would drop duplicates silently. These jobs have to log them, so
they compare each micro-batch with the stored table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthfold.functions.money import TOTAL_TYPE
from monthfold.operators.error_log import add_audit_columns
from monthfold.operators.skew import repartition_for_write
from monthfold.operators.statements import INSERTED, classify_inserts
from monthfold.operators.totals import add_to_totals
from monthfold.plans.marina import summary
from monthfold.plans.marina.readings import (
    DISPLACED,
    is_complete,
    upsert_earliest_readings,
    period_partition,
    read_batch_partitions,
    usage,
)
from monthfold.plans.monthly import ERRORS
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize
from monthfold.sources.store import Release, Store
from monthfold.streaming.runner import publish_batches

UNRATED = "unrated"
INCOMPLETE = "incomplete"
MEMBER_TOTALS = "member_totals"

# Required input columns for a summary.
SUMMARY_SCHEMA = "rut_socio string, periodo string, consumption decimal(28,2)"


def start_summaries_stream(
    summaries: DataFrame,
    source: Extracts,
    store: Store,
    user: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Store and rate the first summary per member and period from a Parquet file stream.

    Later duplicates are logged to `errors`. Accepted summaries that match no rating band are
    listed in `unrated`.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        existing_df = read_batch_partitions(release, summary.SUMMARIES, batch_df)
        classified_df = classify_inserts(
            batch_df, existing_df, summary.KEY, "arrival"
        ).drop("arrival", "kept")
        partition_col = F.when(
            F.col("outcome") == INSERTED, period_partition()
        ).otherwise("repeated")
        staged = release.stage(
            summary.SUMMARIES,
            summary.with_rating(classified_df, source),
            by=partition_col,
        )
        accepted = staged.without(["repeated"])
        release.append(summary.SUMMARIES, accepted.select(summaries.columns))
        rated_df = release.read(accepted)
        release.append(
            summary.RATINGS,
            rated_df.select(*summary.RATING_COLUMNS),
            period_partition(),
        )
        release.append(UNRATED, rated_df.filter(F.isnull("rating")).drop("outcome"))
        if "repeated" in staged.partitions:
            summary.log_duplicate_summaries(
                release, release.read(staged.only(["repeated"])), user
            )

    store.create(
        {
            summary.RATINGS: f"{SUMMARY_SCHEMA}, rating string",
            ERRORS: summary.LOG_SCHEMA,
        }
    )
    order_fields = ("file_modification_time", "file_path", "row_index")
    input_df = summaries.withColumn(
        "arrival", F.struct(*(f"_metadata.{field}" for field in order_fields))
    )
    return publish_batches(
        input_df, store, "member-summaries", write_batch, every=every
    )


def follow_consumption(
    rows: DataFrame,
    source: Extracts,
    store: Store,
    user: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each member's consumption and rating per period in `member_totals`.

    Accepted readings go to `readings`, duplicates to `refused` and rows with nulls to
    `incomplete`. The lowest `id_lectura` per key is kept, even if it arrives late: it replaces the
    stored reading and the total is corrected. A micro-batch reads only its own periods' partitions.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        release.append(
            INCOMPLETE, add_audit_columns(batch_df.filter(~is_complete()), user)
        )
        classified_df = upsert_earliest_readings(release, batch_df, user)
        outcome = F.col("outcome")
        sign = (
            F.when(outcome == INSERTED, 1).when(outcome == DISPLACED, -1).otherwise(0)
        )
        updates_df = classified_df.groupBy(*summary.KEY).agg(
            F.sum(sign).alias("readings"),
            F.count_if(outcome != INSERTED).alias("refused"),
            F.sum(sign * usage()).cast(TOTAL_TYPE).alias("consumption"),
        )
        if (
            existing_df := read_batch_partitions(release, MEMBER_TOTALS, classified_df)
        ) is not None:
            updates_df = add_to_totals(
                existing_df, materialize(updates_df), summary.KEY
            )
        rated_df = summary.with_rating(updates_df, source).drop("rating_status")
        release.upsert(
            MEMBER_TOTALS,
            repartition_for_write(rated_df, "periodo"),
            summary.KEY,
            period_partition(),
        )

    return publish_batches(rows, store, "member-consumption", write_batch, every=every)
