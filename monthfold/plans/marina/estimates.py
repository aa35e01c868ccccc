"""Estimate monthly usage per berth, to bill unread meters and detect anomalous readings.

Usage is modeled as a marina-wide seasonal baseline times a per-berth level, which is additive in log
space. Both use medians for robustness to leaks and faulty meters. An estimate shrinks the
berth-member level toward the berth level, falling back to the zone level if there is no history.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_map
from monthfold.functions.money import TOTAL_TYPE
from monthfold.functions.periods import PeriodStyle
from monthfold.operators.keyed import anti_join
from monthfold.operators.skew import join_skewed
from monthfold.plans.marina.readings import (
    get_accepted_readings,
    is_complete,
    period_month,
)
from monthfold.plans.seasons import forecast_seasonal
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize

BERTH_MEMBER_KEY = ["numero_amarre", "rut_socio"]

# Prior weight of the berth level, expressed as an equivalent number of member readings.
BERTH_WEIGHT = 0.5
# Histogram bins per log unit, used to approximate medians.
_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class UsageModel:
    """Usage model for one period: a seasonal forecast plus berth-member, berth and zone levels."""

    season: float
    holdings: DataFrame
    berths: DataFrame
    zones: DataFrame

    @classmethod
    def fit(cls, source: Extracts, period: str) -> "UsageModel":
        """Fit the model on readings from all periods strictly before `period`."""
        target_month = PeriodStyle.DASHED.parse(period)
        month = F.col("month")
        history = materialize(
            get_accepted_readings(source)
            .filter(F.col("usage") >= 0)
            .select(
                *BERTH_MEMBER_KEY,
                period_month().alias("month"),
                F.log1p("usage").alias("log_use")
            )
            .filter((month < F.lit(target_month)) & (F.year(month) > 0))
        )
        # Safe to collect: one row per month.
        baselines = dict(_compute_binned_medians(history, "month", "log_use").collect())
        level = F.col("log_use") - literal_map(baselines, "date", "double")[month]
        # A berth-member pair has at most one reading per month, so an exact median is cheap.
        holdings = materialize(
            history.groupBy(*BERTH_MEMBER_KEY).agg(
                F.median(level).alias("own"), F.count("*").alias("n")
            )
        )
        weighted_level = (F.col("own") * F.col("n")).cast("decimal(18,9)")
        berths = (
            holdings.groupBy("numero_amarre")
            .agg((F.sum(weighted_level).cast("double") / F.sum("n")).alias("of_berth"))
            .join(source.table("amarre"), "numero_amarre", "full")
            .select("numero_amarre", "of_berth", "letra_zona")
            .transform(materialize)
        )
        zones = _compute_binned_medians(berths, "letra_zona", "of_berth").toDF(
            "letra_zona", "of_zone"
        )
        return cls(forecast_seasonal(baselines, target_month), holdings, berths, zones)

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a usage `estimate` column. `df` must be unique on berth and member."""
        joined_df = df.join(self.holdings, BERTH_MEMBER_KEY, "left")
        joined_df = join_skewed(
            joined_df, self.berths, ["numero_amarre"], "left", keys_like=df
        )
        joined_df = join_skewed(
            joined_df, self.zones, ["letra_zona"], "left", keys_like=self.berths
        )
        member_weight = F.col("n") / (F.col("n") + BERTH_WEIGHT)
        blended_level = member_weight * F.col("own") + (1 - member_weight) * F.col(
            "of_berth"
        )
        level = F.coalesce(blended_level, "of_berth", "of_zone", F.lit(0.0))
        estimate = F.greatest(F.expm1(self.season + level), F.lit(0.0))
        return joined_df.select(*df.columns, estimate.alias("estimate"))


def estimate_readings(source: Extracts, period: str) -> DataFrame:
    """Return each reading in `period` with its `actual` usage and the model's `estimate`."""
    actual = F.col("usage").cast(TOTAL_TYPE).alias("actual")
    readings = get_accepted_readings(source, [period]).select(
        "id_lectura", *BERTH_MEMBER_KEY, actual
    )
    return UsageModel.fit(source, period).estimate(readings)


def estimate_unread(source: Extracts, period: str) -> DataFrame:
    """Return the billable usage `estimate` for each assigned berth with no reading in `period`."""
    readings = source.table("consumo").filter(
        is_complete() & (F.col("periodo") == period)
    )
    assigned_berths = (
        source.table("amarre")
        .filter(F.col("rut_socio") != "")
        .select(*BERTH_MEMBER_KEY)
    )
    unread_berths = anti_join(
        assigned_berths, readings.select("numero_amarre").distinct(), ["numero_amarre"]
    )
    return UsageModel.fit(source, period).estimate(unread_berths)


def _compute_binned_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute group medians to within one bin, in bounded memory. Deterministic, unlike a sketch."""
    histogram = df.groupBy(group_col, F.floor(F.col(value_col) * _BINS_PER_UNIT)).agg(
        F.min(value_col).alias("least"), F.count("*").alias("n")
    )
    return histogram.groupBy(group_col).agg(
        F.percentile("least", 0.5, frequency=F.col("n"))
    )
