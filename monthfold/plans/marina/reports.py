"""Reports on the marina's berths, zones and members."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import parse_date, same_day_years_ago
from monthfold.functions.literals import literal_array
from monthfold.functions.money import TOTAL_TYPE, null_to_zero
from monthfold.operators.components import connected_components
from monthfold.operators.lookups import band_lookup
from monthfold.operators.skew import join_skewed
from monthfold.operators.statements import holds
from monthfold.plans.marina import summary
from monthfold.plans.marina.readings import (
    get_accepted_readings,
    is_complete,
    member_totals,
    month_number,
    period_month,
    list_reading_periods,
)
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize

# Default label for values that do not match exactly one band.
UNCLASSIFIED = "SIN RANGO"


def berth_classes(source: Extracts) -> DataFrame:
    """Look up each member's `berth_class` by berth count, including the lookup status."""
    return band_lookup(
        summary.with_berths(source.table("socio").select("rut_socio"), source),
        source.bands("rango_embarcacion"),
        on="berths",
        value="etiqueta",
        into="berth_class",
        default=UNCLASSIFIED,
    )


def parse_berth_dates(berths_df: DataFrame, run_day: date, years: int) -> DataFrame:
    """Parse both berth dates and rebase the assignment date to `years` before the run year."""
    raw_dates = {"assigned": F.col("fecha_asignacion"), "bought": F.col("fecha_compra")}
    invalid_flags = [
        holds((F.trim(raw) != "") & F.isnull(name)) for name, raw in raw_dates.items()
    ]
    return berths_df.withColumns(
        {name: parse_date(raw) for name, raw in raw_dates.items()}
    ).select(
        "numero_amarre",
        *raw_dates,
        sum(flag.cast("int") for flag in invalid_flags).alias("invalid_texts"),
        same_day_years_ago(F.col("assigned"), run_day, years).alias("rebased"),
    )


def summarize_consumption_by_zone(source: Extracts) -> DataFrame:
    """Aggregate water and power by zone and period, and count readings above the period mean."""
    zone_readings_df = join_skewed(
        get_accepted_readings(source),
        source.table("amarre").select("numero_amarre", "letra_zona"),
        ["numero_amarre"],
        "left",
        keys_like=source.table("consumo"),
    )
    # Pre-aggregate by usage so that both the mean and the comparison run on a much smaller table.
    usage_counts_df = materialize(
        zone_readings_df.groupBy("letra_zona", "periodo", "usage").agg(
            F.count("*").alias("n"),
            F.sum("consumo_agua").alias("water"),
            F.sum("consumo_luz").alias("power"),
        )
    )
    total_usage = F.sum(F.col("water") + F.col("power"))
    period_totals_df = usage_counts_df.groupBy("periodo").agg(
        F.sum("n").alias("all_n"), total_usage.alias("all_used")
    )
    is_above_mean = F.col("usage") * F.col("all_n") > F.col("all_used")
    return (
        join_skewed(usage_counts_df, period_totals_df, ["periodo"])
        .groupBy("letra_zona", "periodo")
        .agg(
            F.sum("n").alias("readings"),
            F.sum("water").cast(TOTAL_TYPE).alias("water"),
            F.sum("power").cast(TOTAL_TYPE).alias("power"),
            (total_usage.cast("double") / F.sum("n")).alias("mean_reading"),
            F.sum(F.when(is_above_mean, F.col("n")).otherwise(0)).alias(
                "above_period_mean"
            ),
        )
    )


def find_reading_gaps(readings_df: DataFrame) -> DataFrame:
    """Find the ranges of missing months between each berth's first and last readings."""
    reading_months_df = readings_df.filter(is_complete()).select(
        "numero_amarre", period_month().alias("month")
    )
    # Each berth's array holds at most one entry per calendar month, regardless of reading count.
    sorted_months = F.sort_array(F.collect_set("month"))
    berth_months_df = reading_months_df.groupBy("numero_amarre").agg(
        sorted_months.alias("read")
    )
    exploded_df = berth_months_df.select(
        "*", F.posexplode("read").alias("index", "before")
    )
    prev_month = F.col("before")
    next_month = F.get("read", F.col("index") + 1)
    return exploded_df.select(
        "numero_amarre",
        F.add_months(prev_month, 1).alias("first_missing"),
        F.add_months(next_month, -1).alias("last_missing"),
        (F.months_between(next_month, prev_month).cast("int") - 1).alias("months"),
    ).filter(F.col("months") > 0)


def count_rating_transitions(source: Extracts) -> DataFrame:
    """Count members for each rating transition between consecutive months."""
    periods = list_reading_periods(source)
    period_pairs = [
        {"previous": earlier, "periodo": later}
        for earlier, later in pairwise(periods)
        if month_number(later) - month_number(earlier) == 1
    ]
    # A member's history has at most one entry per calendar month.
    history = F.map_from_entries(F.collect_list(F.struct("periodo", "consumption")))
    histories_df = (
        member_totals(source, periods)
        .groupBy("rut_socio")
        .agg(history.alias("history"))
    )
    exploded_pairs = F.inline(
        literal_array(period_pairs, "struct<previous string, periodo string>")
    )
    transitions_df = (
        source.table("socio")
        .join(histories_df, "rut_socio", "left")
        .select("history", exploded_pairs)
    )
    for period_col, rating_col in (
        ("previous", "previous_rating"),
        ("periodo", "rating"),
    ):
        consumption_df = transitions_df.withColumn(
            "consumption", null_to_zero(F.col("history")[F.col(period_col)])
        )
        transitions_df = summary.with_rating(
            consumption_df, source, into=rating_col
        ).fillna({rating_col: UNCLASSIFIED})
    return transitions_df.groupBy("periodo", "previous_rating", "rating").agg(
        F.count("*").alias("members")
    )


def find_sharing_groups(source: Extracts, period: str) -> DataFrame:
    """Return each member's berth-sharing group (connected component), its size and consumption."""
    members_df = source.table("socio").select("rut_socio")
    components_df = connected_components(_build_sharing_edges(source)).toDF(
        "rut_socio", "component"
    )
    member_groups_df = materialize(
        members_df.join(components_df, "rut_socio", "left")
        .withColumn("component", F.coalesce("component", "rut_socio"))
        .transform(summary.with_consumption, member_totals(source, [period]), [period])
    )
    group_totals_df = member_groups_df.groupBy("component").agg(
        F.min("rut_socio").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("consumption").cast(TOTAL_TYPE).alias("group_consumption"),
    )
    return join_skewed(member_groups_df, group_totals_df, ["component"]).select(
        "rut_socio", "group_id", "group_size", "group_consumption"
    )


def _build_sharing_edges(source: Extracts) -> DataFrame:
    """Build graph edges between berth holders and the owners of the boats moored there.

    Every member associated with a boat is linked to one of its owners. This gives the same
    connected components as linking every holder to every owner, with one edge per member.
    """
    holders_df = source.table("amarre").select(
        "matricula", "rut_socio", F.lit(False).alias("owns")
    )
    owners_df = source.table("embarcacion").select(
        "matricula", "rut_socio", F.lit(True).alias("owns")
    )
    members_df = source.table("socio").select("rut_socio")
    boat_members_df = join_skewed(
        holders_df.union(owners_df).dropna(), members_df, ["rut_socio"], "left_semi"
    )
    boats_df = boat_members_df.groupBy("matricula").agg(
        F.min(F.when(F.col("owns"), F.col("rut_socio"))).alias("owner"),
        F.bool_or(~F.col("owns")).alias("moored"),
    )
    moored_boats_df = boats_df.filter(F.col("moored") & F.isnotnull("owner"))
    return join_skewed(boat_members_df, moored_boats_df, ["matricula"]).select(
        "rut_socio", "owner"
    )
