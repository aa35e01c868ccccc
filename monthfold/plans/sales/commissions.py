"""The month-end sales job.

Each order earns its seller an allowance, based on the subtotal's rate band, and a commission,
based on the seller's status. The job publishes `detail` with one row per order, `totals` with one
row per seller, and `errors` with every lookup that fell back to its default.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import (
    apply_rate,
    net_total,
    null_to_zero,
    strict_sum,
    sum_or_zero,
)
from monthfold.functions.periods import (
    MONTH_COLUMN,
    PeriodStyle,
    month_and_year,
    month_of,
)
from monthfold.operators.lookups import band_lookup, key_lookup
from monthfold.operators.skew import HotKeys, join_skewed, estimate_num_tasks
from monthfold.operators.totals import add_to_totals
from monthfold.plans.monthly import JobRun, MonthlyJob, get_published_release
from monthfold.plans.sales.orders import (
    deduplicate_orders,
    list_order_months,
    read_orders_for_months,
)
from monthfold.sources.extracts import Extracts
from monthfold.sources.order_book import OrderBook
from monthfold.sources.store import Snapshot, Store

# Defaults for failed lookups, and the routine names under which the failures are logged.
DEFAULT_COMMISSION_RATE = Decimal("0.03")
DEFAULT_STORE = "NO HAY TIENDA REGISTRADA"
ROUTINES = {
    "allowance_rate": "PKG_ASIG",
    "commission_rate": "FN_PCT_COM",
    "store": "FN_TIENDA",
}

# Key in `marks` that records each month's order version and the release that published it.
_ISSUED_ORDERS_KEY = "orders issued"

TOTALS = "totals"
ORDER_COLUMNS = ("fec_orden", "id_empleado", "subtotal")
DETAIL_COLUMNS = (
    "mes",
    "anno",
    "id_orden",
    "fec_orden",
    "run_empleado",
    "seller_name",
    "status_name",
    "store",
    "allowance",
    "commission",
    "total",
)


def with_allowance(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `allowance`: subtotal (null as 0) times band rate; 0 unless exactly one band matches."""
    base_df = orders.withColumn("_base", null_to_zero("subtotal"))
    orders_with_rate = band_lookup(
        base_df, bands, on="_base", value="tasa", into="allowance_rate", default=0
    )
    allowance = apply_rate(F.col("_base"), F.col("allowance_rate")).cast("long")
    return orders_with_rate.withColumn("allowance", allowance).drop("_base")


def with_commission(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `commission`: the subtotal times the rate for the seller's `id_status`."""
    orders_with_rate = key_lookup(
        orders,
        statuses,
        on="id_status",
        value="tasa",
        into="commission_rate",
        default=DEFAULT_COMMISSION_RATE,
    )
    commission = apply_rate(F.col("subtotal"), F.col("commission_rate")).cast("long")
    return orders_with_rate.withColumn("commission", commission)


def with_store(
    rows: DataFrame, stores: DataFrame, default: str | None = DEFAULT_STORE
) -> DataFrame:
    """Add `store`: the store address looked up by `id_tienda`."""
    return key_lookup(
        rows, stores, on="id_tienda", value="nombre", into="store", default=default
    )


def price_orders(
    orders: DataFrame, source: Extracts, keys_like: DataFrame
) -> DataFrame:
    """Compute the detail rows for deduplicated orders with non-null dates.

    Each order produces one row per matching seller status row, so orders with an unknown seller or
    status are dropped. `keys_like` is used to detect skewed seller keys, and its size determines
    the number of tasks.
    """
    employees = source.table("empleado").withColumnRenamed("nombre", "seller_name")
    sellers = employees.select(
        "id_empleado", "run_empleado", "seller_name", "id_status", "id_tienda"
    )
    statuses = source.codes("status")
    status_names = statuses.select("codigo", "nombre").toDF("id_status", "status_name")
    num_tasks = estimate_num_tasks(keys_like)
    orders_with_seller = join_skewed(
        orders, sellers, ["id_empleado"], keys_like=keys_like, tasks=num_tasks
    )
    return (
        join_skewed(orders_with_seller, status_names, ["id_status"])
        .transform(with_allowance, source.bands("porcentaje_asignacion_orden"))
        .transform(with_commission, statuses)
        .transform(with_store, source.codes("tienda"))
        .withColumns(
            {
                MONTH_COLUMN: month_of(F.col("fec_orden")),
                **month_and_year(F.col("fec_orden")),
                "total": net_total(["allowance", "commission"]),
            }
        )
        .select(
            *DETAIL_COLUMNS,
            MONTH_COLUMN,
            "id_tienda",
            *(f"{lookup}_status" for lookup in ROUTINES),
        )
    )


def price_months(
    source: Extracts, months: Sequence[date], hot: HotKeys | None = None
) -> DataFrame:
    """Compute the detail rows for all orders in `months`. For `hot`, see `find_hot_order_keys`."""
    orders = read_orders_for_months(source, months)
    return price_orders(
        deduplicate_orders(orders, *ORDER_COLUMNS, hot=hot), source, keys_like=orders
    )


def seller_totals(detail: DataFrame, per: Sequence[str] = (MONTH_COLUMN,)) -> DataFrame:
    """Aggregate the amount owed to each seller, per month by default.

    `total` is null if any detail amount is null; `known_total` sums the non-null amounts.
    """
    return detail.groupBy(*per, "run_empleado").agg(
        F.count("*").alias("details"),
        strict_sum("total").alias("total"),
        sum_or_zero("total").alias("known_total"),
    )


JOB = MonthlyJob(
    TOTALS,
    seller_totals,
    error_columns=["id_orden"],
    routines=ROUTINES,
    sizes_its_tasks=True,
)


def run(
    source: Extracts,
    store: Store,
    period: str,
    *,
    marks: Mapping[str, object] | None = None,
    hot: HotKeys | None = None,
) -> JobRun:
    """Run the month-end close for `period` (MMYYYY), overwriting the previous run's outputs."""
    month = PeriodStyle.COMPACT.parse(period)
    return JOB.refresh(store, price_months(source, [month], hot), month, marks)


def backfill(
    source: Extracts,
    store: Store,
    months: Sequence[date] | None = None,
    *,
    hot: HotKeys | None = None,
    **options,
) -> list[date]:
    """Backfill `months`, or the full order history by default; see `MonthlyJob.backfill`."""
    months = list_order_months(source) if months is None else months
    return JOB.backfill(
        store,
        lambda batch_months: price_months(source, batch_months, hot),
        months,
        **options,
    )


def restate_changed_months(
    source: Extracts, book: OrderBook, store: Store
) -> list[date]:
    """Republish and return the months whose orders changed since they were last published.

    Each month is recomputed from its own order book partition; other months' outputs are
    unchanged. If a run is interrupted, the next one catches up. Months that another run has
    published in the meantime are also republished, because that run's input version is unknown.
    """
    versions = book.versions()

    def build_checkpoint(snapshot: Snapshot) -> dict[str, list]:
        return {
            str(month): [version, get_published_release(snapshot, month)]
            for month, version in versions.items()
        }

    snapshot = store.snapshot()
    last_checkpoint = snapshot.marks.get(_ISSUED_ORDERS_KEY, {})
    current_checkpoint = build_checkpoint(snapshot)
    stale_months = sorted(
        month
        for month in versions
        if last_checkpoint.get(str(month)) != current_checkpoint[str(month)]
    )
    # The order book is already deduplicated, so skip hot key detection.
    backfill(source.using(orden=book), store, stale_months, hot=HotKeys(), rerun=True)
    if stale_months:
        with store.release() as release:
            release.marks[_ISSUED_ORDERS_KEY] = build_checkpoint(release)
    return stale_months


def add_to_seller_totals(
    store: Store, detail: DataFrame, batch: str, insert_missing: bool = False
) -> None:
    """Add one month's detail rows to the sellers' running totals. Idempotent per `batch` name.

    Sellers without an existing total are skipped unless `insert_missing` is set.
    """
    idempotency_key = f"added {batch}"
    with store.release({idempotency_key: True}) as release:
        if idempotency_key in release.marks:
            release.withdraw()
            return
        increments = seller_totals(detail, per=())
        updated_totals = add_to_totals(
            release.stored(TOTALS), increments, ["run_empleado"], insert_missing
        )
        release.upsert(TOTALS, updated_totals, ["run_empleado"])
