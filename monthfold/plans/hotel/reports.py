"""Reports on the hotel's rooms, tours and guests."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE, convert_currency, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN, month_of
from monthfold.operators.skew import join_skewed
from monthfold.operators.statements import holds
from monthfold.plans.hotel.billing import (
    checkout_date,
    get_room_prices,
    get_tour_bookings,
    with_agency,
)
from monthfold.sources.extracts import Extracts

# Stays longer than this are treated as data entry errors.
MAX_STAY_NIGHTS = 366


def find_repeat_charges(bills: DataFrame) -> DataFrame:
    """Return guests with multiple bills and their duplicated tour and consumption charges."""
    extra_charges = F.max(F.col("tours") + F.col("consumption"))
    return (
        bills.groupBy("id_huesped")
        .agg(
            F.count("*").alias("bills"),
            F.min("estadia").alias("shortest_stay"),
            F.max("estadia").alias("longest_stay"),
            (extra_charges * (F.count("*") - 1))
            .cast(TOTAL_TYPE)
            .alias("repeated_charges"),
        )
        .filter(F.col("bills") > 1)
    )


def audit_reservations(source: Extracts, exchange_rate: Decimal | int) -> DataFrame:
    """Report each reservation's `lodging` charge, or why billing drops or misprices it."""
    reservations = source.table("reserva")
    line_items = reservations.select(
        "*", F.explode_outer("habitaciones").alias("room_code")
    )
    # Each reservation's line items are aggregated map-side, before any shuffle.
    stays = (
        join_skewed(line_items, get_room_prices(source), ["room_code"], "left")
        .groupBy(
            "id_reserva",
            "id_huesped",
            "estadia",
            month_of(checkout_date()).alias(MONTH_COLUMN),
        )
        .agg(
            F.count("sound").alias("known_rooms"),
            F.every(holds(F.col("sound"))).alias("sound"),
            F.sum("price").cast(TOTAL_TYPE).alias("price"),
        )
    )
    guests = source.table("huesped").select(
        "id_huesped", F.lit(True).alias("known_guest")
    )
    drop_reason = (
        F.when(F.isnull(MONTH_COLUMN), "NO_CHECKOUT")
        .when(F.isnull("known_guest"), "UNKNOWN_GUEST")
        .when(F.col("known_rooms") == 0, "NO_ROOM")
    )
    audit_df = join_skewed(
        stays, guests, ["id_huesped"], "left", keys_like=reservations
    ).select(
        "id_reserva",
        MONTH_COLUMN,
        drop_reason.when(F.col("sound"), "OK").otherwise("MISPRICED").alias("outcome"),
        F.when(
            drop_reason.isNull(), (F.col("price") * F.col("estadia")).cast(TOTAL_TYPE)
        ).alias("lodging"),
    )
    return convert_currency(audit_df, ["lodging"], exchange_rate)


def summarize_rooms_by_night(source: Extracts) -> DataFrame:
    """Aggregate rooms sold and revenue in dollars by night and room class."""
    stays = source.table("reserva").filter(
        F.isnotnull("ingreso") & F.col("estadia").between(1, MAX_STAY_NIGHTS)
    )
    room_bookings = stays.select(
        "ingreso", "estadia", F.explode("habitaciones").alias("room_code")
    )
    # Pre-aggregate identical stays so that each is exploded into nights only once.
    stay_counts = room_bookings.groupBy("room_code", "ingreso", "estadia").agg(
        F.count("*").alias("rooms")
    )
    offsets = F.sequence(F.lit(0), F.col("estadia").cast("int") - 1)
    nightly_counts = (
        stay_counts.withColumn("offset", F.explode(offsets))
        .groupBy(F.date_add("ingreso", "offset").alias("night"), "room_code")
        .agg(F.sum("rooms").alias("rooms"))
    )
    revenue = (F.col("rooms") * F.col("price")).cast(TOTAL_TYPE)
    priced_df = join_skewed(nightly_counts, get_room_prices(source), ["room_code"])
    return priced_df.select("night", "room_code", "rooms", revenue.alias("revenue"))


def summarize_tours_by_agency(source: Extracts) -> DataFrame:
    """Aggregate bookings, guests, participants and revenue in dollars by agency and tour."""
    guests = source.table("huesped").select("id_huesped", "id_agencia", "tours")
    return (
        get_tour_bookings(with_agency(guests, source.codes("agencia")), source)
        .groupBy("agency", "id_tour")
        .agg(
            F.count("*").alias("bookings"),
            F.count_distinct("id_huesped").alias("guests"),
            sum_or_zero("num_personas").alias("people"),
            sum_or_zero("charge").cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def estimate_distinct_guests(reservations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct guest counts by checkout month.

    Shuffles only HyperLogLog sketches of `2 ** precision` registers, never guest rows. The default
    precision has a standard error of 0.8%.
    """
    checkouts = reservations.select(
        "id_huesped", month_of(checkout_date()).alias(MONTH_COLUMN)
    ).dropna()
    monthly_sketches = checkouts.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("reservations"),
        F.hll_sketch_agg("id_huesped", precision).alias("seen"),
    )
    # The unpartitioned window is safe: it holds one sketch per month, regardless of guest count.
    cumulative_sketch = F.hll_union_agg("seen").over(Window.orderBy(MONTH_COLUMN))
    return monthly_sketches.select(
        MONTH_COLUMN,
        "reservations",
        F.hll_sketch_estimate("seen").alias("guests"),
        F.hll_sketch_estimate(cumulative_sketch).alias("guests_to_date"),
    )
