"""Fit consumption bands to the distribution of members' monthly totals.

The bands come from optimal 1-D k-means clustering of the log totals. Spark aggregates the totals
into a histogram of at most a few thousand bins, and dynamic programming finds the optimal breaks
between bins. Bins are refined until breaks inside them could reduce the cost by less than 10%.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_dataframe
from monthfold.functions.money import TOTAL_TYPE
from monthfold.plans.marina.readings import member_totals
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize

# Bins per log unit, and also sub-bins per split bin. The full amount range is about 65 log units.
_HISTOGRAM_RESOLUTION = 64
_BINS_SPLIT_PER_PASS = 16
# Maximum ratio of within-bin squared error to between-bin cost. This bounds the final cost at
# (1 + 0.002) / (1 - sqrt(0.002)) ** 2 < 1.1 times the optimum.
_SPREAD_TOLERANCE = 0.002


def propose_bands(source: Extracts, count: int) -> DataFrame:
    """Fit `count` bands to the positive totals across all members and periods."""
    return fit_ranges(
        member_totals(source).select(F.col("consumption").alias("total")), count
    )


def fit_ranges(totals: DataFrame, count: int) -> DataFrame:
    """Cluster positive `total` values into `count` ranges, or one per distinct value if fewer."""
    total = F.col("total")
    positive_df = totals.filter(total > 0)
    bins = _build_histogram(positive_df, F.floor(F.log(total) * _HISTOGRAM_RESOLUTION))
    for iteration in itertools.count():
        breaks, cost = _find_optimal_breaks(bins, min(count, len(bins)))
        splittable_bins = sorted(
            (b for b in bins if b.lowest < b.highest), key=lambda b: -b.spread
        )
        within_tolerance = (
            sum(b.spread for b in splittable_bins) <= _SPREAD_TOLERANCE * cost
        )
        if not splittable_bins or (within_tolerance and len(bins) >= count):
            break
        if not iteration:
            positive_df = materialize(positive_df)
        bins = _split_bins(positive_df, bins, splittable_bins[:_BINS_SPLIT_PER_PASS])

    bands = [
        {
            "band": band,
            "lowest": bins[start].lowest,
            "highest": bins[stop - 1].highest,
            "totals": sum(b.n for b in bins[start:stop]),
        }
        for band, (start, stop) in enumerate(itertools.pairwise(breaks), start=1)
    ]
    schema = f"band int, lowest {TOTAL_TYPE}, highest {TOTAL_TYPE}, totals bigint"
    return literal_dataframe(totals.sparkSession, bands, schema)


def _build_histogram(totals: DataFrame, bin_id: Column) -> list[Row]:
    log_total = F.log("total")
    grouped = totals.filter(bin_id.isNotNull()).groupBy(bin_id.alias("cell"))
    bin_stats = grouped.agg(
        F.count("*").alias("n"),
        F.avg(log_total).alias("mean"),
        (F.var_pop(log_total) * F.count("*")).alias("spread"),
        F.min("total").alias("lowest"),
        F.max("total").alias("highest"),
    )
    return sorted(bin_stats.collect(), key=lambda b: b.lowest)


def _split_bins(
    totals: DataFrame, bins: list[Row], bins_to_split: list[Row]
) -> list[Row]:
    total, sub_bin_exprs = F.col("total"), []
    for index, parent_bin in enumerate(bins_to_split):
        relative_position = (total - parent_bin.lowest).cast("double") / float(
            parent_bin.highest - parent_bin.lowest
        )
        sub_bin_id = F.floor(relative_position * _HISTOGRAM_RESOLUTION) + index * (
            _HISTOGRAM_RESOLUTION + 1
        )
        sub_bin_exprs.append(
            F.when(total.between(parent_bin.lowest, parent_bin.highest), sub_bin_id)
        )
    unsplit_bins = [b for b in bins if b not in bins_to_split]
    return sorted(
        unsplit_bins + _build_histogram(totals, F.coalesce(*sub_bin_exprs)),
        key=lambda b: b.lowest,
    )


def _find_optimal_breaks(bins: list[Row], count: int) -> tuple[list[int], float]:
    """Return the bin indices bounding `count` ranges with minimum squared error, and that error."""
    sizes = np.array([b.n for b in bins], dtype=float)
    means = np.array([b.mean for b in bins])
    # cost[k, stop] is the minimum error for bins[:stop] in k ranges; the last begins at start[k, stop].
    cost = np.full((count + 1, len(bins) + 1), np.inf)
    start = np.zeros(cost.shape, dtype=int)
    cost[0, 0] = 0.0
    for stop in range(1, len(bins) + 1):
        n = sizes[:stop][::-1]
        x = (means[:stop] - means[stop - 1])[::-1]
        last_range_cost = (np.cumsum(n * x * x) - np.cumsum(n * x) ** 2 / np.cumsum(n))[
            ::-1
        ]
        candidate_costs = cost[:-1, :stop] + last_range_cost
        cost[1:, stop], start[1:, stop] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    breaks = [len(bins)]
    for k in range(count, 0, -1):
        breaks.append(int(start[k, breaks[-1]]))
    return breaks[::-1], float(cost[count, len(bins)])
