"""Month-end hotel billing job.

Produces one bill per guest and length of stay for each checkout month. A bill covers lodging, all
of the guest's tours and their consumption, minus two discounts. Amounts are computed in dollars and
then converted. The job publishes `detail` (the bills), `points` (loyalty points per bill) and
`errors`. A month is blocked if any consumption amount does not match exactly one discount band.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import add_days
from monthfold.functions.labels import map_values
from monthfold.functions.literals import literal_map
from monthfold.functions.money import (
    TOTAL_TYPE,
    apply_rate,
    convert_currency,
    net_total,
    null_to_zero,
)
from monthfold.functions.periods import (
    MONTH_COLUMN,
    PeriodStyle,
    in_months,
    may_end_in_months,
    month_of,
)
from monthfold.functions.text import full_name
from monthfold.operators.joins import attach_aggregates
from monthfold.operators.lookups import band_lookup, key_lookup, list_lookup
from monthfold.operators.skew import join_skewed
from monthfold.plans.hotel.points import POINTS, loyalty_points
from monthfold.plans.monthly import JobRun, MonthlyJob, months_in
from monthfold.settings import INLINE_CODES
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import Store

logger = logging.getLogger(__name__)

# Discount rates by agency, the default for guests with no agency, and the routine names
# used to log failed lookups.
AGENCY_DISCOUNTS = {"VIAJES ALBERTI": Decimal("0.1"), "VIAJES ENIGMA": Decimal("0.2")}
DEFAULT_AGENCY = "NO POSEE AGENCIA"
ROUTINES = {"agency": "FN_AGENCIA", "consumption": "FN_CONSUMOS"}

RESERVATIONS = "reservations"
AMOUNTS = (
    "lodging",
    "consumption",
    "tours",
    "subtotal",
    "consumption_discount",
    "agency_discount",
    "total",
)
BILL_COLUMNS = ("id_huesped", "estadia", "name", "agency", *AMOUNTS)

JOB = MonthlyJob(
    POINTS,
    loyalty_points,
    error_columns=["id_huesped", "estadia"],
    routines=ROUTINES,
    strict_lookup="discount_rate",
)


def checkout_date() -> Column:
    """Return the checkout date: the check-in date plus the length of stay."""
    return add_days(F.col("ingreso"), F.col("estadia"))


def read_reservations_by_checkout(
    source: Extracts, months: Sequence[date]
) -> DataFrame:
    """Read reservations that check out in `months`, including very long and negative stays.

    If the table is sorted by check-in date, row groups for other months are pruned.
    """
    pruning_filter = may_end_in_months(F.col("ingreso"), F.col("estadia"), months)
    return source.table("reserva").filter(
        pruning_filter & in_months(checkout_date(), months)
    )


def load_reservations(store: Store, reservations: DataFrame) -> DataFrame:
    """Write `reservations` sorted to maximize row group pruning in monthly billing.

    Rows are sorted by check-in date. Negative stays and stays over a week are clustered separately,
    because a single outlier forces a scan of its entire row group.
    """
    nights = F.col("estadia")
    stay_category = (
        F.when(nights < 0, -1).when(nights <= 7, 0).when(nights <= 31, 1).otherwise(2)
    )
    return store.replace(
        RESERVATIONS, reservations.orderBy(stay_category, "ingreso", "id_reserva")
    )


def warn_missing_checkouts(source: Extracts) -> None:
    """Warn about reservations with a null checkout date, which bills and monthly reports omit."""
    if (
        missing_count := source.table("reserva")
        .filter(checkout_date().isNull())
        .count()
    ):
        logger.warning(
            "%d reservation(s) have no checkout; the billing audit lists them",
            missing_count,
        )


def list_checkout_months(source: Extracts) -> list[date]:
    """Return the distinct checkout months, logging a warning if any checkout date is null."""
    warn_missing_checkouts(source)
    return months_in(source.table("reserva"), month_of(checkout_date()))


def get_room_prices(source: Extracts) -> DataFrame:
    """Return the nightly `price` per `room_code`, including minibar. Duplicate codes are summed.

    `sound` is true if the code is unique and both amounts are non-null.
    """
    rooms = source.codes("habitacion").groupBy(F.col("codigo").alias("room_code"))
    price = F.sum(F.col("valor") + F.col("valor_minibar"))
    return rooms.agg(
        price.alias("price"), ((F.count("*") == 1) & price.isNotNull()).alias("sound")
    )


def get_tour_prices(source: Extracts) -> DataFrame:
    """Return the per-person `price` for each `id_tour`. Duplicate codes are summed."""
    tours = source.codes("tour").groupBy(F.col("codigo").alias("id_tour"))
    return tours.agg(F.sum("valor").alias("price"))


def get_tour_bookings(guests: DataFrame, source: Extracts) -> DataFrame:
    """Explode `tours` into one row per booking of a known tour, with guest columns and `charge`."""
    exploded_df = guests.select("*", F.inline("tours")).drop("tours")
    bookings = join_skewed(exploded_df, get_tour_prices(source), ["id_tour"])
    return bookings.withColumn("charge", F.col("price") * F.col("num_personas"))


def lodging(source: Extracts, months: Sequence[date]) -> DataFrame:
    """Sum lodging charges by checkout month, guest and length of stay, ignoring unknown rooms."""
    rooms = read_reservations_by_checkout(source, months).select(
        month_of(checkout_date()).alias(MONTH_COLUMN),
        "id_huesped",
        "estadia",
        F.explode("habitaciones").alias("room_code"),
    )
    return (
        join_skewed(rooms, get_room_prices(source), ["room_code"])
        .groupBy(MONTH_COLUMN, "id_huesped", "estadia")
        .agg((F.sum("price") * F.col("estadia")).cast(TOTAL_TYPE).alias("lodging"))
    )


def with_tour_charges(guests: DataFrame, source: Extracts) -> DataFrame:
    """Replace each guest's `tours` array with its total charge. Tours are undated, so all count.

    A small price table is inlined as a map literal to avoid a shuffle.
    """
    inline_limit = INLINE_CODES.of(guests.sparkSession)
    price_rows = get_tour_prices(source).dropna().take(inline_limit + 1)
    if len(price_rows) > inline_limit:
        bookings = get_tour_bookings(guests.select("id_huesped", "tours"), source)
        total_charge = F.sum("charge").cast(TOTAL_TYPE)
        return attach_aggregates(
            guests.drop("tours"), bookings, ["id_huesped"], tours=total_charge
        )
    prices = literal_map(dict(price_rows), "string", TOTAL_TYPE)

    def add_charge(acc: Column, tour: Column) -> Column:
        return (
            acc + null_to_zero(prices[tour["id_tour"]] * tour["num_personas"])
        ).cast(TOTAL_TYPE)

    return guests.withColumn(
        "tours",
        null_to_zero(F.aggregate("tours", F.lit(0).cast(TOTAL_TYPE), add_charge)),
    )


def with_agency(guests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Add the `agency` name, looked up by `id_agencia`."""
    return key_lookup(
        guests,
        agencies,
        on="id_agencia",
        value="nombre",
        into="agency",
        default=DEFAULT_AGENCY,
    )


def with_consumption(guests: DataFrame) -> DataFrame:
    """Add `consumption` from `consumos`; 0 unless it has exactly one entry and that is non-null."""
    enriched_df = list_lookup(guests, "consumos", into="consumption")
    return enriched_df.withColumn("consumption", null_to_zero("consumption"))


def with_consumption_discount(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `consumption_discount` at the matching band's rate; null unless exactly one matches."""
    with_rate_df = band_lookup(
        rows, bands, on="consumption", value=null_to_zero("tasa"), into="discount_rate"
    )
    discount = apply_rate(F.col("consumption"), F.col("discount_rate"))
    return with_rate_df.withColumn("consumption_discount", discount)


def bill_guests(
    source: Extracts, months: Sequence[date], exchange_rate: Decimal | int
) -> DataFrame:
    """Compute the bills for the given checkout months, in local currency."""
    guests = source.table("huesped").select(
        "id_huesped",
        full_name("nom_huesped", "appat_huesped", "apmat_huesped").alias("name"),
        "id_agencia",
        "tours",
        "consumos",
    )
    agency_rate = map_values(F.col("agency"), AGENCY_DISCOUNTS, default=0)
    status_columns = [f"{lookup}_status" for lookup in (*ROUTINES, JOB.strict_lookup)]
    return (
        lodging(source, months)
        .join(with_consumption(with_tour_charges(guests, source)), "id_huesped")
        .transform(with_agency, source.codes("agencia"))
        .transform(with_consumption_discount, source.bands("tramos_consumos"))
        .withColumn("subtotal", net_total(["lodging", "tours", "consumption"]))
        .withColumn("agency_discount", apply_rate(F.col("subtotal"), agency_rate))
        .withColumn(
            "total",
            net_total(["subtotal"], ["consumption_discount", "agency_discount"]),
        )
        .transform(convert_currency, AMOUNTS, exchange_rate)
        .select(*BILL_COLUMNS, MONTH_COLUMN, *status_columns)
    )


def run(
    source: Extracts,
    store: Store,
    exchange_rate: Decimal | int,
    period: str,
    *,
    marks: Mapping[str, object] | None = None,
) -> JobRun:
    """Bill the checkouts in `period` (MM/YYYY), overwriting the previous run's outputs."""
    month = PeriodStyle.SLASHED.parse(period)
    return JOB.refresh(store, bill_guests(source, [month], exchange_rate), month, marks)


def backfill(
    source: Extracts,
    store: Store,
    exchange_rate: Decimal | int,
    months: Sequence[date] | None = None,
    **options,
) -> list[date]:
    """Backfill `months`, or all checkout months by default; see `MonthlyJob.backfill`."""
    months = list_checkout_months(source) if months is None else months
    return JOB.backfill(
        store,
        lambda batch_months: bill_guests(source, batch_months, exchange_rate),
        months,
        **options,
    )
