"""Predefined runs of the marina jobs and reports. Each run publishes to a temporary store."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators.constraints import LOADED
from monthfold.operators.error_log import collect_lookup_errors
from monthfold.operators.joins import attach_aggregates
from monthfold.plans.marina import (
    anomalies,
    band_fit,
    estimates,
    load,
    readings,
    reports,
    summary,
)
from monthfold.plans.monthly import ERRORS
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import create_temp_store

PERIOD = "02-2024"
RUN_DAY = date(2024, 7, 1)
# Readings loaded before this date form the first batch; the rest form the second.
SECOND_BATCH_START = date(2023, 9, 15)


def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marina job for February 2024: each member's boats, berths and consumption."""
    run = summary.run(
        Extracts(spark, data_dir), create_temp_store(spark, "marina"), PERIOD, RUN_DAY
    )
    return run.detail.select(*summary.SUMMARY_COLUMNS)


def member_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each member's February 2024 consumption, storing the ratings if none is null."""
    run = summary.store_ratings(
        Extracts(spark, data_dir), create_temp_store(spark, "marina"), PERIOD
    )
    return run.detail.select(
        *summary.RATING_COLUMNS, F.col("rating_status").alias("status")
    )


def member_summary_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run January 2024 once and February twice, and return the duplicate-key error log."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "marina")
    store.create({ERRORS: summary.LOG_SCHEMA})
    for period in ("01-2024", PERIOD, PERIOD):
        summary.run(source, store, period, RUN_DAY, user="batch")
    return store.read(ERRORS).drop("logged_at")


def member_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all periods, each one atomically, and return per-period metrics."""
    store = create_temp_store(spark, "marina")
    summary.backfill(Extracts(spark, data_dir), store, RUN_DAY)
    periods_df, summaries_df = map(
        store.snapshot().read, (summary.PERIODS, summary.SUMMARIES)
    )
    return attach_aggregates(periods_df, summaries_df, ["periodo"], stored=F.count("*"))


def marina_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four marina tables, and count their stored and quarantined rows by outcome."""
    store = create_temp_store(spark, "marina-tables")
    load.load(Extracts(spark, data_dir), store)
    snapshot, outcome_dfs = store.snapshot(), []
    for name in load.TABLE_CONSTRAINTS:
        outcome_dfs.append(snapshot.read(name).select(F.lit(name), F.lit(LOADED)))
        outcome_dfs.append(
            snapshot.read(load.quarantine(name)).select(F.lit(name), "outcome")
        )
    combined_df = reduce(DataFrame.union, outcome_dfs).toDF("table_name", "outcome")
    return combined_df.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def reading_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert two batches of readings into a keyed table and return the second batch's outcomes."""
    store = create_temp_store(spark, "readings")
    for batch_df in _split_into_two_batches(spark, data_dir):
        with store.release() as release:
            classified_df = readings.insert_readings(release, batch_df)
    return classified_df.select("id_lectura", "outcome", "kept_id")


def reading_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of readings and return the latest values and correction for each key."""
    store = create_temp_store(spark, "readings")
    for batch_df in _split_into_two_batches(spark, data_dir):
        readings.merge_corrections(store, batch_df)
    return store.read(readings.CORRECTED).drop("first_id", "first_usage")


def berth_count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify members by berth count and write failed band lookups to the error log."""
    with create_temp_store(spark, "berth-classes").release() as release:
        release.replace("classes", reports.berth_classes(Extracts(spark, data_dir)))
        classes_df = release.read("classes")
        routines = {"berth_class": "BERTH_CLASS"}
        release.replace(
            ERRORS, collect_lookup_errors(classes_df, ["rut_socio", "berths"], routines)
        )
    return classes_df.withColumnRenamed("berth_class_status", "status")


def berth_dates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse berth dates and rebase the assignment date to three years before the run year."""
    return reports.parse_berth_dates(
        Extracts(spark, data_dir).table("amarre"), RUN_DAY, years=3
    )


def zone_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate water and power by zone and period, comparing readings with the period mean."""
    return reports.summarize_consumption_by_zone(Extracts(spark, data_dir))


def missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each berth's monthly meter readings."""
    return reports.find_reading_gaps(Extracts(spark, data_dir).table("consumo"))


def member_rating_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members' month-over-month transitions between consumption ratings."""
    return reports.count_rating_transitions(Extracts(spark, data_dir))


def member_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members connected by shared berths, with each group's February 2024 consumption."""
    return reports.find_sharing_groups(Extracts(spark, data_dir), PERIOD)


def reading_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each March 2024 reading with its estimate based on earlier months."""
    estimates_df = estimates.estimate_readings(Extracts(spark, data_dir), "03-2024")
    return estimates_df.select("id_lectura", "numero_amarre", "actual", "estimate")


def unread_berth_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billable usage for each assigned berth with no reading in March 2024."""
    return estimates.estimate_unread(Extracts(spark, data_dir), "03-2024")


def odd_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with its berth and seasonal baseline, flagging leaks and faults."""
    return anomalies.flag_readings(Extracts(spark, data_dir))


def consumption_band_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four consumption bands to the members' actual monthly totals."""
    return band_fit.propose_bands(Extracts(spark, data_dir), count=4)


def _split_into_two_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    readings_df = Extracts(spark, data_dir).table("consumo")
    in_first_batch = F.col("fecha_carga") < F.lit(SECOND_BATCH_START)
    return [readings_df.filter(in_first_batch), readings_df.filter(~in_first_batch)]
