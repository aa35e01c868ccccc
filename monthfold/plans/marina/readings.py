"""Deduplicate and merge monthly water and power readings, keyed by berth, member and period."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE
from monthfold.functions.periods import PeriodStyle
from monthfold.operators.error_log import add_audit_columns
from monthfold.operators.keyed import first_per_key, filter_by_batch_keys, unseen
from monthfold.operators.skew import repartition_for_write
from monthfold.operators.statements import ALREADY_STORED, INSERTED, classify_inserts
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Release, Store, Table

KEY = ("numero_amarre", "rut_socio", "periodo")
METERS = ("consumo_agua", "consumo_luz")

READINGS = "readings"
REFUSED = "refused"
CORRECTED = "corrected"
MERGED_IDS = "merged_ids"
DISPLACED = "DISPLACED"


def is_complete() -> Column:
    """Check that all key columns and both meter columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, (*KEY, *METERS)))


def usage() -> Column:
    """Return the sum of water and power consumption."""
    return F.col("consumo_agua") + F.col("consumo_luz")


def is_valid_period() -> Column:
    """Check that `periodo` exactly matches the MM-YYYY format."""
    return PeriodStyle.DASHED.matches(F.col("periodo"))


def period_month() -> Column:
    """Return the first day of `periodo`, or null if it is malformed."""
    return PeriodStyle.DASHED.to_month(F.col("periodo"))


def period_partition() -> Column:
    """Return the partition value: `periodo` if it is valid, otherwise "malformed"."""
    return F.when(is_valid_period(), F.col("periodo")).otherwise("malformed")


def read_batch_partitions(
    release: Release, table: str, batch_df: DataFrame
) -> DataFrame | None:
    """Read the stored partitions that a batch touches, if any.

    The number of partition values collected is bounded by the number of calendar months.
    """
    if release.table(table) is None:
        return None
    partition_rows = batch_df.select(period_partition()).distinct().collect()
    return release.stored(table, [row[0] for row in partition_rows])


def get_accepted_readings(
    source: Extracts, periods: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate complete readings, keeping the earliest per key, and add `usage`."""
    readings_df = source.table("consumo").filter(is_complete())
    if periods is not None:
        readings_df = readings_df.filter(F.col("periodo").isin([*periods]))
    return first_per_key(readings_df, KEY, "id_lectura").withColumn("usage", usage())


def member_totals(source: Extracts, periods: Sequence[str] | None = None) -> DataFrame:
    """Aggregate `readings` and `consumption` by member and period, including unknown members."""
    return (
        get_accepted_readings(source, periods)
        .groupBy("rut_socio", "periodo")
        .agg(
            F.count("*").alias("readings"),
            F.sum("usage").cast(TOTAL_TYPE).alias("consumption"),
        )
    )


def list_reading_periods(source: Extracts) -> list[str]:
    """List the valid periods that have complete readings, oldest first.

    The number of periods collected is bounded by the number of calendar months.
    """
    periods_df = (
        source.table("consumo")
        .filter(is_complete() & is_valid_period())
        .select("periodo")
    )
    return sorted(
        (row.periodo for row in periods_df.distinct().collect()), key=month_number
    )


def month_number(period: str) -> int:
    """Convert a valid MM-YYYY period to a sequential month index."""
    month, year = map(int, period.split("-"))
    return year * 12 + month


def insert_readings(
    release: Release,
    batch_df: DataFrame,
    user: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Append complete rows with new keys to `readings`, and log duplicates in `refused`.

    Returns every complete row with its `outcome` and the `kept_id` of its key. The table is
    partitioned by period, so only the partitions that the batch touches are checked.
    """
    batch_df = batch_df.filter(is_complete())
    existing_df = read_batch_partitions(release, READINGS, batch_df)
    classified_df = classify_inserts(
        batch_df, existing_df, KEY, "id_lectura"
    ).withColumnRenamed("kept", "kept_id")
    staged = _stage_classified_readings(
        release, add_audit_columns(classified_df, user, at)
    )
    release.append(READINGS, staged.without([REFUSED]).select(batch_df.columns))
    return release.read(staged)


def upsert_earliest_readings(
    release: Release, batch_df: DataFrame, user: str | None = None
) -> DataFrame:
    """Upsert readings, keeping the lowest `id_lectura` per key regardless of arrival order.

    Outcomes are logged and returned as in `insert_readings`. A stored reading replaced by an
    earlier one is also logged and returned, with the outcome DISPLACED.
    """
    candidates_df = batch_df.filter(is_complete()).withColumn("incoming", F.lit(True))
    if (
        existing_df := read_batch_partitions(release, READINGS, candidates_df)
    ) is not None:
        candidates_df = candidates_df.unionByName(
            filter_by_batch_keys(existing_df, candidates_df, KEY).withColumn(
                "incoming", F.lit(False)
            )
        )
    is_incoming = F.col("incoming")
    with_sort_key_df = candidates_df.withColumn(
        "turn", F.struct("id_lectura", is_incoming)
    )
    ranked_df = classify_inserts(with_sort_key_df, None, KEY, "turn")
    is_earliest = F.col("outcome") == INSERTED
    outcome = F.when(~is_incoming, DISPLACED).when(
        ~F.col("kept.incoming"), ALREADY_STORED
    )
    classified_df = ranked_df.filter(is_incoming | ~is_earliest).select(
        *batch_df.columns,
        outcome.otherwise(F.col("outcome")).alias("outcome"),
        F.col("kept.id_lectura").alias("kept_id"),
    )
    staged = _stage_classified_readings(release, add_audit_columns(classified_df, user))
    release.upsert(READINGS, staged.without([REFUSED]).select(batch_df.columns), KEY)
    return release.read(staged)


def merge_corrections(store: Store, batch_df: DataFrame) -> None:
    """Upsert resubmitted readings into `corrected`, keeping the highest `id_lectura` per key.

    `versions` counts a key's rows and `correction` is the change in usage since the first
    version. Previously merged IDs are skipped, so batches can be replayed or overlap. Each batch
    reads only the partitions that it touches, and writes only the keys that it changes.
    """
    with scratch_scope(), store.release() as release:
        new_df = batch_df.filter(is_complete())
        if (
            merged_ids_df := read_batch_partitions(release, MERGED_IDS, new_df)
        ) is not None:
            new_df = materialize(unseen(new_df, merged_ids_df, ["id_lectura"]))
        new_ids_df = repartition_for_write(
            new_df.select("id_lectura", "periodo"), "periodo"
        )
        release.append(MERGED_IDS, new_ids_df, period_partition())
        versions_df = new_df.select(
            *KEY,
            "id_lectura",
            *METERS,
            F.lit(1).alias("versions"),
            F.col("id_lectura").alias("first_id"),
            usage().alias("first_usage"),
        )
        if (
            existing_df := read_batch_partitions(release, CORRECTED, new_df)
        ) is not None:
            versions_df = versions_df.union(
                filter_by_batch_keys(existing_df, new_df, KEY).select(
                    *versions_df.columns
                )
            )
        merged_df = versions_df.groupBy(*KEY).agg(
            F.max("id_lectura").alias("id_lectura"),
            *(F.max_by(meter, "id_lectura").alias(meter) for meter in METERS),
            F.sum("versions").alias("versions"),
            F.min("first_id").alias("first_id"),
            F.min_by("first_usage", "first_id").alias("first_usage"),
        )
        merged_df = merged_df.withColumn(
            "correction", (usage() - F.col("first_usage")).cast(TOTAL_TYPE)
        )
        release.upsert(
            CORRECTED,
            repartition_for_write(merged_df, "periodo"),
            KEY,
            period_partition(),
        )


def _stage_classified_readings(release: Release, classified_df: DataFrame) -> Table:
    """Stage accepted rows partitioned by period, and append rejected rows to `refused`."""
    partition_expr = F.when(F.col("outcome") == INSERTED, period_partition()).otherwise(
        REFUSED
    )
    staged = release.stage(
        READINGS, repartition_for_write(classified_df, "periodo"), by=partition_expr
    )
    release.append(REFUSED, staged.only([REFUSED]))
    return staged
