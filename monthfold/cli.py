"""Command-line interface: `python -m monthfold <command> --help`.

Exits with 0 if everything was published, 1 if a job, month or statement was not published,
and 2 for invalid arguments or missing input.
"""

import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from monthfold import plans, streaming
from monthfold.functions.periods import PeriodStyle
from monthfold.plans.close.month_end import JOBS, CloseParameters, close_month
from monthfold.plans.credit import accounts, cap
from monthfold.plans.hotel import billing
from monthfold.plans.marina import load, summary
from monthfold.plans.payroll import pay
from monthfold.plans.payroll.rules import ALL_EMPLOYEES, WITH_SALES
from monthfold.plans.sales import commissions
from monthfold.plans.sql_functions import call_log, catalog
from monthfold.plans.staff.table import (
    delete_staff,
    insert_staff,
    merge_feed,
    update_staff,
)
from monthfold.session import build_session
from monthfold.sources import change_files, order_files
from monthfold.sources.extracts import Extracts
from monthfold.sources.inbox import Inbox
from monthfold.sources.order_book import ORDERS, OrderBook
from monthfold.sources.schemas import SCHEMAS
from monthfold.sources.store import Store
from monthfold.streaming import credit, hotel, marina, payroll, sales, staff

logger = logging.getLogger(__name__)

_RULES = {"all-employees": ALL_EMPLOYEES, "with-sales": WITH_SALES}
_LOADS = "marina orders reservations order-files change-files staff-changes credit-changes".split()
# These jobs read one extract as a stream and the others as static tables.
_STREAMING_JOBS = {
    "commissions": ("orden", sales.follow_commissions),
    "seller-totals": ("orden", sales.follow_seller_totals),
    "staff": ("empleado_cambio", staff.follow_staff),
    "headcount": ("empleado_cambio", staff.follow_headcount),
    "salary-bill": ("empleado_cambio", staff.follow_salary_bill),
    "readings": ("consumo", marina.follow_consumption),
}
# These streams use an inbox as their source.
_INBOX_STREAMS = ("credit-cap", "points", "pay-ratings", "summaries")
# Jobs whose SQL functions can return fallback values.
_FUNCTION_REGISTRARS = {
    "sales": catalog.register_sales_functions,
    "hotel": catalog.register_hotel_functions,
    "payroll": catalog.register_payroll_functions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name}: {query.__doc__}"
                for name, query in _discover_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("monthfold").setLevel(logging.INFO)
    spark = build_session(args.master)
    store = Store(spark, args.store)
    if args.command == "show":
        return 0 if _show(store, args) else 1
    source = Extracts(spark, args.input)
    if missing := source.missing_columns():
        logger.error("The extracts lack the columns %s", ", ".join(missing))
        return 2
    if getattr(args, "order_book", None):
        order_book = OrderBook(Store(spark, args.order_book))
        if ORDERS not in order_book.store.snapshot().names:
            logger.error("No orders have been loaded into %s", args.order_book)
            return 2
        source = source.using(orden=order_book)
    if getattr(args, "reservations", None):
        reservations = (
            Store(spark, args.reservations).snapshot().stored(billing.RESERVATIONS)
        )
        if reservations is None:
            logger.error("No reservations have been loaded into %s", args.reservations)
            return 2
        source = source.using(reserva=reservations)
    try:
        return 0 if args.handler(source, store, args) else 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.error("%s", error)
        return 2


def _run(source: Extracts, store: Store, args: Namespace) -> bool:
    match args.command:
        case "sales":
            result = commissions.run(source, store, args.period)
        case "hotel":
            result = billing.run(source, store, args.exchange_rate, args.period)
        case "payroll":
            allowances = (args.transport, args.meal)
            result = pay.run(
                source,
                store,
                args.period,
                *allowances,
                args.run_day,
                _RULES[args.rules],
            )
        case _:
            result = summary.run(source, store, args.period, args.run_day)
    return result.published


def _backfill(source: Extracts, store: Store, args: Namespace) -> bool:
    if args.command == "marina-backfill":
        return not summary.backfill(source, store, args.run_day)
    months = args.rerun and [PeriodStyle.DASHED.parse(period) for period in args.rerun]
    options = {"months": months, "rerun": bool(months)}
    match args.command:
        case "sales-backfill":
            unpublished = commissions.backfill(source, store, **options)
        case "hotel-backfill":
            unpublished = billing.backfill(source, store, args.exchange_rate, **options)
        case _:
            allowances = {"transport": args.transport, "meal": args.meal}
            unpublished = pay.backfill(
                source, store, rules=_RULES[args.rules], **allowances, **options
            )
    return not unpublished


def _restate(source: Extracts, store: Store, args: Namespace) -> bool:
    months = commissions.restate_changed_months(
        source, OrderBook(Store(store.spark, args.order_book)), store
    )
    logger.info(
        "Months issued: %s", ", ".join(f"{month:%m-%Y}" for month in months) or "none"
    )
    return True


def _close(source: Extracts, store: Store, args: Namespace) -> bool:
    parameters = CloseParameters.for_month(
        args.period, args.exchange_rate, args.run_day
    )
    status_df = close_month(source, store.path, parameters, args.only)
    status_df.select("job", "output", "published", "row_count").orderBy(
        "job", "output"
    ).show()
    return status_df.filter(
        status_df["job"].isin(args.only) & ~status_df["published"]
    ).isEmpty()


def _load(source: Extracts, store: Store, args: Namespace) -> bool:
    match args.what:
        case "marina":
            load.load(source, store)
        case "orders":
            OrderBook(store).add(source.table("orden"))
        case "reservations":
            billing.load_reservations(store, source.table("reserva"))
        case "order-files":
            order_files.load_orders(
                store, order_files.read_order_files(store.spark, args.input)
            )
        case "change-files":
            lines_df = change_files.read_change_lines(store.spark, args.input)
            change_files.load_changes(store, lines_df)
        case "staff-changes":
            merge_feed(store, source.table("empleado"), source.table("empleado_cambio"))
        case _:
            cap.replay_statements(store, source.table("credito_cambio"))
    return True


def _change(source: Extracts, store: Store, args: Namespace) -> bool:
    if args.command == "hire":
        new_hires_df = store.spark.read.parquet(args.rows)
        return insert_staff(store, source.table("empleado"), new_hires_df).published
    condition = F.expr(args.where)
    if args.command == "delete-staff":
        delete_staff(store, source.table("empleado"), condition)
        return True
    assignments = {column: F.expr(value) for column, value in args.set}
    if args.command == "update-staff":
        update_staff(store, source.table("empleado"), condition, assignments)
    elif store.snapshot().table(cap.CUSTOMERS):
        logger.info(
            "The cap is %s", accounts.update_accounts(store, condition, assignments)
        )
    else:
        logger.error("No customers have been loaded into %s", store.path)
        return False
    return True


def _call(source: Extracts, store: Store, args: Namespace) -> bool:
    for job in args.functions:
        options = {"run_day": args.run_day} if job == "payroll" else {}
        _FUNCTION_REGISTRARS[job](source, traced=True, **options)
    tables = {
        name: source.table(name) for name in SCHEMAS if f"{{{name}}}" in args.statement
    }
    call_log.run_logged(store, args.statement, args.subject, **tables)
    return True


def _follow(source: Extracts, store: Store, args: Namespace) -> bool:
    options = {"store": store, "every": args.every}
    inbox = Inbox(store.spark, args.inbox or f"{source.folder}/{args.what}")
    match args.what:
        case name if name in _STREAMING_JOBS:
            extract_name, start_stream = _STREAMING_JOBS[name]
            query = start_stream(source.stream(extract_name), source, **options)
        case "sales":
            query = sales.start_sales_total_stream(source.stream("orden"), **options)
        case "audit":
            query = staff.start_audit_stream(
                source.stream("empleado_cambio"), **options
            )
        case "credit-cap":
            query = credit.start_credit_cap_stream(
                inbox.stream(SCHEMAS["credito_cambio"]), **options
            )
        case "points":
            query = hotel.start_loyalty_points_stream(
                inbox.stream(hotel.BILL_SCHEMA), **options
            )
        case "pay-ratings":
            query = payroll.start_pay_ratings_stream(
                inbox.stream(payroll.PAY_SCHEMA), **options
            )
        case _:
            query = marina.start_summaries_stream(
                inbox.stream(marina.SUMMARY_SCHEMA), source, **options
            )
    query.awaitTermination()
    return True


def _query(source: Extracts, store: Store, args: Namespace) -> bool:
    store.replace(
        args.name, _discover_queries()[args.name](source.spark, source.folder)
    )
    return True


def _discover_queries() -> dict[str, Callable]:
    """Find the public functions with signature `(spark, data_dir)` in all `queries` modules."""
    modules = [
        f"{plans.__name__}.{m.name}" for m in iter_modules(plans.__path__) if m.ispkg
    ]
    return {
        name: function
        for module in [*modules, streaming.__name__]
        for name, function in getmembers(import_module(f"{module}.queries"), isfunction)
        if not name.startswith("_")
        and [*signature(function).parameters] == ["spark", "data_dir"]
    }


def _show(store: Store, args: Namespace) -> bool:
    snapshot = store.snapshot()
    if args.table in snapshot.names:
        snapshot.read(args.table).show(args.rows, truncate=False)
        return True
    print(
        f"Release {snapshot.number} has the tables: {', '.join(snapshot.names) or 'none'}"
    )
    return args.table is None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="monthfold", description="Month-end jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *options: ArgumentParser
    ) -> None:
        path_opts = _shared_option("--input", required=True, help="folder to read")
        path_opts.add_argument("--store", required=True, help="folder to publish into")
        subparsers.add_parser(
            name, help=help_text, parents=[path_opts, *options]
        ).set_defaults(handler=handler)

    compact_period, slashed_period, dashed_period = (
        _shared_option(
            "--period",
            required=True,
            type=_period_validator(style),
            help=f"MM{style.value}YYYY",
        )
        for style in PeriodStyle
    )
    rate = _shared_option(
        "--exchange-rate", required=True, type=_rate, help="per dollar"
    )
    run_day_today = _shared_option(
        "--run-day", type=date.fromisoformat, default=date.today(), help="YYYY-MM-DD"
    )
    run_day_month_end = _shared_option(
        "--run-day", type=date.fromisoformat, help="default: end of the period"
    )
    payroll_opts = _shared_option("--rules", choices=_RULES, default="all-employees")
    payroll_opts.add_argument("--transport", type=int, default=pay.TRANSPORT_ALLOWANCE)
    payroll_opts.add_argument("--meal", type=int, default=pay.MEAL_ALLOWANCE)
    rerun = _shared_option(
        "--rerun",
        nargs="+",
        type=_period_validator(PeriodStyle.DASHED),
        metavar="MM-YYYY",
    )
    job_filter = _shared_option("--only", nargs="+", choices=JOBS, default=[*JOBS])
    trigger_interval = _shared_option(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    order_book = _shared_option(
        "--order-book", help="a store of loaded orders, to read in place of the extract"
    )
    reservations = _shared_option(
        "--reservations", help="a store of loaded reservations, likewise"
    )

    add_command(
        "sales",
        _run,
        "allowance and commission of a month's orders",
        compact_period,
        order_book,
    )
    add_command(
        "hotel",
        _run,
        "bills and points of a month's checkouts",
        slashed_period,
        rate,
        reservations,
    )
    add_command(
        "payroll",
        _run,
        "a month's gross pay and ratings",
        compact_period,
        payroll_opts,
        run_day_month_end,
        order_book,
    )
    add_command(
        "marina", _run, "a period's member summaries", dashed_period, run_day_today
    )
    add_command(
        "close",
        _close,
        "all four jobs of a month",
        dashed_period,
        rate,
        run_day_month_end,
        job_filter,
        order_book,
        reservations,
    )
    add_command(
        "sales-backfill",
        _backfill,
        "sales for every month not stored yet",
        rerun,
        order_book,
    )
    required_order_book = _shared_option(
        "--order-book", required=True, help="a store of loaded orders"
    )
    add_command(
        "sales-restate",
        _restate,
        "sales for the months whose orders have changed",
        required_order_book,
    )
    add_command(
        "hotel-backfill",
        _backfill,
        "bills for every month not stored yet",
        rerun,
        rate,
        reservations,
    )
    add_command(
        "payroll-backfill",
        _backfill,
        "the same for the payroll",
        rerun,
        payroll_opts,
        order_book,
    )
    add_command("marina-backfill", _backfill, "the same for the marina", run_day_today)
    add_command(
        "load",
        _load,
        "load tables, files or changes",
        _shared_option("what", choices=_LOADS),
    )
    rows = _shared_option(
        "--rows", required=True, help="Parquet table of id_empleado and other columns"
    )
    where = _shared_option(
        "--where", required=True, help="SQL condition; 'true' for all rows"
    )
    assignments = _shared_option(
        "--set", required=True, nargs=2, action="append", metavar=("COLUMN", "SQL")
    )
    add_command("hire", _change, "add rows to the stored staff, all or none", rows)
    add_command(
        "update-staff",
        _change,
        "update the stored staff, with audit",
        where,
        assignments,
    )
    add_command(
        "delete-staff", _change, "delete from the stored staff, with audit", where
    )
    add_command(
        "update-credit",
        _change,
        "update the stored customers, under the cap",
        where,
        assignments,
    )
    sql_opts = _shared_option(
        "statement", help="SQL in which an extract is written like {empleado}"
    )
    sql_opts.add_argument(
        "--functions", required=True, action="append", choices=_FUNCTION_REGISTRARS
    )
    sql_opts.add_argument(
        "--subject", required=True, help="id column that the log repeats"
    )
    add_command(
        "sql",
        _call,
        "call the jobs' calculations and log their fallbacks",
        sql_opts,
        run_day_today,
    )
    stream_opts = _shared_option(
        "what", choices=[*_STREAMING_JOBS, "sales", "audit", *_INBOX_STREAMS]
    )
    stream_opts.add_argument(
        "--inbox", help=f"for {', '.join(_INBOX_STREAMS)}; default: INPUT/<name>"
    )
    add_command(
        "follow",
        _follow,
        "run a streaming job on an extract or an inbox",
        stream_opts,
        trigger_interval,
    )
    query_name = _shared_option("name", choices=_discover_queries(), metavar="name")
    add_command(
        "query", _query, "store the result of a ready-made report or check", query_name
    )
    subparsers.add_parser("queries", help="list the ready-made reports and checks")

    show_parser = subparsers.add_parser(
        "show", help="list a store's tables, or print one"
    )
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--store", required=True)
    show_parser.add_argument("--rows", type=int, default=20)
    return parser


def _shared_option(name: str, **kwargs: object) -> ArgumentParser:
    """Create a parent parser with one argument that subcommands can share."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(name, **kwargs)
    return parent_parser


def _period_validator(style: PeriodStyle) -> Callable[[str], str]:
    def validate(text: str) -> str:
        try:
            style.parse(text)
        except ValueError as error:
            raise ArgumentTypeError(error) from None
        return text

    return validate


def _rate(text: str) -> Decimal:
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) or not Decimal(text):
        raise ArgumentTypeError(f"{text!r} is not a positive number")
    return Decimal(text)
