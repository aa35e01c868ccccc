"""The month-end marina job.

Each member's summary holds their tenure in years, boat and berth counts, consumption, and how that
consumption compares with the period's mean reading. Unlike the other jobs, this one is append-only:
each (member, period) key is published once to `summaries` and `ratings`, and later attempts are
logged as duplicates in `errors`. A null tenure or rating fails the whole period.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import completed_years
from monthfold.functions.labels import compare_label
from monthfold.functions.literals import literal_array
from monthfold.functions.money import null_to_zero
from monthfold.functions.periods import PeriodStyle
from monthfold.operators.error_log import add_audit_columns
from monthfold.operators.joins import attach_aggregates
from monthfold.operators.keyed import unseen, semi_join
from monthfold.operators.lookups import band_lookup
from monthfold.operators.ordered import add_row_numbers
from monthfold.plans.marina.readings import member_totals, list_reading_periods
from monthfold.plans.monthly import ERRORS, JobRun, mark_published, get_pending_batches
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Release, Store

logger = logging.getLogger(__name__)

SUMMARIES = "summaries"
RATINGS = "ratings"
FAILURES = "failures"
PERIODS = "periods"

KEY = ("rut_socio", "periodo")
SUMMARY_COLUMNS = (*KEY, "tenure", "boats", "berths", "consumption", "relation")
RATING_COLUMNS = (*KEY, "consumption", "rating")
LOG_SCHEMA = """
    error_id bigint, rut_socio string, periodo string, technical_error string, run_user string,
    failed_statement string, description string, logged_at timestamp_ntz"""

# Labels for the comparison with the mean, and the error message for a duplicate summary.
RELATIONS = {
    "above": "Mayor al promedio",
    "below": "Menor al promedio",
    "equal": "Igual al promedio",
}
ALREADY_ISSUED_MESSAGE = "Resumen socio %s en el periodo %s ya ha sido emitido"


def with_berths(members: DataFrame, source: Extracts) -> DataFrame:
    """Add the number of `berths` that each member holds."""
    return attach_aggregates(
        members, source.table("amarre"), ["rut_socio"], berths=F.count("*")
    )


def with_boats(members: DataFrame, source: Extracts) -> DataFrame:
    """Add the number of distinct registered `boats` that each member owns."""
    boat_count = F.count_distinct("matricula")
    return attach_aggregates(
        members, source.table("embarcacion"), ["rut_socio"], boats=boat_count
    )


def with_consumption(
    members: DataFrame, totals: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return one row per member and period with `consumption` from `totals`, defaulting to 0."""
    member_periods_df = members.withColumn(
        "periodo", F.explode(literal_array(periods, "string"))
    )
    consumption_df = member_periods_df.join(
        totals.select(*KEY, "consumption"), [*KEY], "left"
    )
    return consumption_df.withColumn("consumption", null_to_zero("consumption"))


def with_rating(rows: DataFrame, source: Extracts, into: str = "rating") -> DataFrame:
    """Add the rating for each row's `consumption`, or null unless exactly one band matches."""
    bands = source.bands("rango_consumo")
    return band_lookup(rows, bands, on="consumption", value="etiqueta", into=into)


def rate_members(source: Extracts, periods: Sequence[str]) -> DataFrame:
    """Compute every member's consumption and rating for the given periods."""
    members_df = source.table("socio").select("rut_socio")
    return with_rating(
        with_consumption(members_df, member_totals(source, periods), periods), source
    )


def compute_period_totals(totals: DataFrame) -> DataFrame:
    """Compute the reading count (`n`), total usage (`used`) and `mean_reading` per period."""
    period_totals_df = totals.groupBy("periodo").agg(
        F.sum("readings").alias("n"), F.sum("consumption").alias("used")
    )
    return period_totals_df.withColumn(
        "mean_reading", F.col("used").cast("double") / F.col("n")
    )


def summarize_members(
    source: Extracts,
    periods: Sequence[str],
    run_day: date,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build every member's summary and rating for the given periods from `member_totals`."""
    totals = member_totals(source, periods) if totals is None else totals
    tenure = completed_years(F.col("fecha_ingreso"), F.lit(run_day))
    # Multiply instead of dividing so that rounding cannot affect equality with the mean.
    relation = compare_label(
        F.col("consumption") * F.col("n"), F.col("used"), **RELATIONS
    )
    return (
        source.table("socio")
        .select("rut_socio", tenure.alias("tenure"))
        .transform(with_boats, source)
        .transform(with_berths, source)
        .transform(with_consumption, totals, periods)
        # Safe to broadcast: at most one row per period in `periods`.
        .join(F.broadcast(compute_period_totals(totals)), "periodo", "left")
        .withColumn("relation", relation)
        .transform(with_rating, source)
        .select(*SUMMARY_COLUMNS, "rating")
    )


def run(
    source: Extracts,
    store: Store,
    period: str,
    run_day: date,
    user: str | None = None,
    *,
    marks: Mapping[str, object] | None = None,
) -> JobRun:
    """Publish the summaries for `period` (MM-YYYY) that have not been published yet."""
    PeriodStyle.DASHED.parse(period)
    summaries_df = materialize(summarize_members(source, [period], run_day))
    if failure_count := summaries_df.filter(_is_invalid_summary()).count():
        return JobRun.refused(
            summaries_df, f"{failure_count} member(s) have no tenure or no rating"
        )
    with scratch_scope(), store.release(marks) as release:
        _publish_summaries(release, summaries_df, [period], user)
    return JobRun(summaries_df)


def backfill(
    source: Extracts,
    store: Store,
    run_day: date,
    user: str | None = None,
    periods_per_batch: int = 24,
) -> list[str]:
    """Publish every unpublished period that has readings, and return the periods that failed.

    A failed period writes no summaries and does not block the others. Members that fail validation
    are written to `failures`, and metrics for each attempted period are upserted into `periods`.
    """
    failed_periods = []
    for periods in get_pending_batches(
        store, list_reading_periods(source), periods_per_batch
    ):
        with scratch_scope(), store.release() as release:
            totals = materialize(member_totals(source, periods))
            summaries_df = materialize(
                summarize_members(source, periods, run_day, totals)
            )
            release.upsert(
                PERIODS, _compute_period_metrics(totals, summaries_df), ["periodo"]
            )
            release.replace_partitions(
                FAILURES, summaries_df.filter(_is_invalid_summary()), "periodo", periods
            )
            failure_partitions = release.table(FAILURES).partitions
            _publish_summaries(
                release,
                summaries_df,
                [period for period in periods if period not in failure_partitions],
                user,
            )
        failed_periods += [period for period in periods if period in failure_partitions]
    if failed_periods:
        logger.error("No summaries were issued for %s", ", ".join(failed_periods))
    return failed_periods


def store_ratings(source: Extracts, store: Store, period: str) -> JobRun:
    """Recompute and overwrite a period's ratings (not its summaries), e.g. after a band change."""
    PeriodStyle.DASHED.parse(period)
    ratings_df = rate_members(source, [period])
    with store.release() as release:
        staged = release.stage(RATINGS, ratings_df, by="periodo")
        if failure_count := release.read(staged).filter(F.isnull("rating")).count():
            release.withdraw()
            return JobRun.refused(
                ratings_df, f"{failure_count} member(s) have no rating"
            )
        release.replace_partitions(
            RATINGS, staged.select(RATING_COLUMNS), "periodo", [period]
        )
    return JobRun(release.read(staged))


def log_duplicate_summaries(
    release: Release, duplicates_df: DataFrame, user: str | None
) -> None:
    """Log a duplicate-key error for each row, continuing the existing `error_id` sequence."""
    existing_errors_df = release.stored(ERRORS)
    next_id = 1 if existing_errors_df is None else existing_errors_df.count() + 1
    errors_df = add_audit_columns(
        add_row_numbers(duplicates_df.select(*KEY), "error_id", start=next_id), user
    ).select(
        "error_id",
        *KEY,
        F.lit("DUPLICATE_KEY: (rut_socio, periodo) is already stored").alias(
            "technical_error"
        ),
        "run_user",
        F.lit(f"insert into {SUMMARIES}").alias("failed_statement"),
        F.format_string(ALREADY_ISSUED_MESSAGE, *KEY).alias("description"),
        "logged_at",
    )
    release.append(ERRORS, errors_df)


def _publish_summaries(
    release: Release, summaries_df: DataFrame, periods: Sequence[str], user: str | None
) -> None:
    summaries_df = summaries_df.filter(F.col("periodo").isin([*periods]))
    existing_df = release.stored(SUMMARIES, periods)
    for table, columns in ((SUMMARIES, SUMMARY_COLUMNS), (RATINGS, RATING_COLUMNS)):
        new_df = unseen(summaries_df, release.stored(table, periods), KEY)
        release.append(table, new_df.select(*columns), by="periodo")
    release.create(ERRORS, LOG_SCHEMA)
    if existing_df is not None:
        log_duplicate_summaries(
            release, semi_join(summaries_df, existing_df, KEY), user
        )
    mark_published(release, periods)


def _is_invalid_summary() -> Column:
    return F.isnull("tenure") | F.isnull("rating")


def _compute_period_metrics(totals: DataFrame, summaries_df: DataFrame) -> DataFrame:
    return attach_aggregates(
        compute_period_totals(totals).select("periodo", "mean_reading"),
        summaries_df,
        ["periodo"],
        above_mean=F.count_if(F.col("relation") == RELATIONS["above"]),
        failures=F.count_if(_is_invalid_summary()),
    )
