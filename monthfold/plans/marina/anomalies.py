"""Detect leaks and faulty meters across the full history of readings.

Usage is modeled as a marina-wide seasonal baseline times a per-berth level. The level is the
leave-one-out median of the berth's readings. Berths are split into two folds, each using the other
fold's median as its baseline, so no reading influences its own estimate. Medians are computed from
log-scale histograms, which bound the work per berth regardless of its number of readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_map
from monthfold.functions.money import null_to_zero
from monthfold.operators.skew import join_skewed
from monthfold.plans.marina.readings import get_accepted_readings, period_partition
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize

METERS = {"water": "consumo_agua", "power": "consumo_luz"}
# A reading is anomalous if it is above or below its estimate by more than this factor.
TOLERANCE = 5

# Histogram bins per log unit, and a sentinel level for zero usage, far below all other bins.
_BINS_PER_LOG_UNIT = 200
_ZERO_USAGE_LEVEL = -100 * _BINS_PER_LOG_UNIT
# Periods with fewer readings fall back to the baseline across all periods.
_MIN_SEASONAL_READINGS = 20


def flag_readings(source: Extracts) -> DataFrame:
    """Return accepted readings with water and power estimates and a `flag`: OK, LEAK or FAULT."""
    readings = materialize(
        get_accepted_readings(source).select(
            *("id_lectura", "numero_amarre", "periodo"),
            *(F.col(column).alias(meter) for meter, column in METERS.items()),
            F.pmod(F.xxhash64("numero_amarre"), 2).cast("string").alias("half"),
            period_partition().alias("season"),
        )
    )
    baselines = _compute_seasonal_baselines(readings)
    levels = {
        meter: F.when(F.col(meter) == 0, _ZERO_USAGE_LEVEL).otherwise(
            _usage_bin(F.col(meter)) - baselines[meter]
        )
        for meter in METERS
    }
    joined_df = join_skewed(
        readings, _get_median_neighbors(readings, levels), ["numero_amarre"], "left"
    )
    estimates = {
        meter: F.round(
            F.exp(
                (baselines[meter] + _leave_one_out_median(meter, levels[meter]))
                / _BINS_PER_LOG_UNIT
            ),
            3,
        )
        for meter in METERS
    }
    is_high = {meter: F.col(meter) > TOLERANCE * estimates[meter] for meter in METERS}
    is_low = {meter: F.col(meter) < estimates[meter] / TOLERANCE for meter in METERS}
    flag = (
        F.when(F.least(*METERS) < 0, "FAULT")
        .when(is_high["water"], "LEAK")
        .when(is_high["power"] | is_low["water"] | is_low["power"], "FAULT")
        .otherwise("OK")
    )
    return joined_df.select(
        *("id_lectura", "numero_amarre", "periodo", *METERS),
        *(estimate.alias(f"{meter}_estimate") for meter, estimate in estimates.items()),
        flag.alias("flag"),
    )


def _usage_bin(usage: Column) -> Column:
    """Return the log-scale bin for `usage`, or null if usage is not positive."""
    return F.round(F.log(usage) * _BINS_PER_LOG_UNIT).cast("int")


def _compute_seasonal_baselines(readings: DataFrame) -> dict[str, Column]:
    """Return, per meter, the median bin for a reading's period, computed on the other fold."""
    usage_df = readings.unpivot(["half", "season"], [*METERS], "meter", "use")
    median = F.percentile(_usage_bin(F.col("use")), 0.5).cast("int").alias("cell")
    medians = usage_df.rollup("meter", "half", "season").agg(
        median, F.count("*").alias("n")
    )
    reliable_medians = medians.filter(
        F.isnull("season") | (F.col("n") >= _MIN_SEASONAL_READINGS)
    )
    # Safe to collect: four rows per month (two meters, two folds).
    median_rows = reliable_medians.select(
        F.concat_ws(" ", "meter", "half", "season"), "cell"
    ).collect()
    baseline_map = literal_map(dict(median_rows), "string", "int")
    other_fold = F.translate("half", "01", "10")

    def get_baseline(meter: str, *period: Column) -> Column:
        return baseline_map[F.concat_ws(" ", F.lit(meter), other_fold, *period)]

    return {
        meter: F.coalesce(
            get_baseline(meter, F.col("season")), get_baseline(meter), F.lit(0)
        )
        for meter in METERS
    }


def _get_median_neighbors(readings: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """Return the middle-ranked levels per berth and meter, as needed for leave-one-out medians."""
    levels_df = readings.unpivot(
        "numero_amarre", [levels[m].alias(m) for m in METERS], "meter", "level"
    )
    histogram = levels_df.dropna().groupBy("numero_amarre", "meter", "level").count()
    meter_window = Window.partitionBy("numero_amarre", "meter")
    ranked_df = histogram.withColumns(
        {
            "rank": F.sum("count").over(meter_window.orderBy("level")),
            "n": F.sum("count").over(meter_window),
        }
    )
    midpoint = F.col("n") / 2
    ranks = [
        F.floor(midpoint),
        F.floor(midpoint) + 1,
        F.ceil(midpoint),
        F.ceil(midpoint) + 1,
    ]

    def get_level_at_rank(meter: str, rank: Column) -> Column:
        return F.min(
            F.when((F.col("meter") == meter) & (F.col("rank") >= rank), F.col("level"))
        )

    neighbors_by_meter = {
        meter: F.array(*(get_level_at_rank(meter, rank) for rank in ranks))
        for meter in METERS
    }
    agg_exprs = (
        neighbors.alias(f"{meter}_middle")
        for meter, neighbors in neighbors_by_meter.items()
    )
    return ranked_df.groupBy("numero_amarre").agg(*agg_exprs)


def _leave_one_out_median(meter: str, level: Column) -> Column:
    """Return the median level of the berth's other readings, or 0 (an average berth) if none."""
    lower, after_lower, upper, after_upper = (
        F.col(f"{meter}_middle")[i] for i in range(4)
    )
    median_low = F.when(level <= lower, after_lower).otherwise(lower)
    median_high = F.when(level <= upper, after_upper).otherwise(upper)
    # A negative reading has a null level, so it is already excluded from the histogram.
    return null_to_zero(
        F.when(level.isNull(), upper + after_lower).otherwise(median_low + median_high)
        / 2
    )
