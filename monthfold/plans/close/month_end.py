"""Orchestration of the sales, hotel, payroll and marina jobs as a single month-end close.

Each job publishes to its own store, `<output_dir>/<job>`. The `<output_dir>/close` store holds
an audit record of what was published.
"""

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.periods import PeriodStyle, next_month
from monthfold.plans.hotel import billing
from monthfold.plans.marina import summary
from monthfold.plans.monthly import DETAIL, ERRORS
from monthfold.plans.payroll import pay
from monthfold.plans.sales import commissions
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import Store

logger = logging.getLogger(__name__)

JOBS = ("sales", "hotel", "payroll", "marina")
OUTPUTS = ("detail", "derived", "errors")
RECORD = "record"


@dataclass(frozen=True)
class CloseParameters:
    """The period and parameters for each job, in the format its entry point expects."""

    sales_period: str
    hotel_period: str
    exchange_rate: Decimal | int
    payroll_period: str
    payroll_run_day: date
    marina_period: str
    marina_run_day: date
    transport: int = pay.TRANSPORT_ALLOWANCE
    meal: int = pay.MEAL_ALLOWANCE

    @classmethod
    def for_month(
        cls, period: str, exchange_rate: Decimal | int, run_day: date | None = None
    ) -> "CloseParameters":
        """Configure all jobs for one MM-YYYY month. `run_day` defaults to the day after month end."""
        run_day = run_day or next_month(PeriodStyle.DASHED.parse(period))
        compact_period = period.replace("-", "")
        slashed_period = period.replace("-", "/")
        return cls(
            compact_period,
            slashed_period,
            exchange_rate,
            compact_period,
            run_day,
            period,
            run_day,
        )


class _CloseJob(NamedTuple):
    run: partial
    tables: tuple[str, str, str]

    @property
    def arguments(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.run.keywords.items())


def close_month(
    source: Extracts,
    output_dir: str,
    parameters: CloseParameters,
    only: Collection[str] = JOBS,
) -> DataFrame:
    """Run the jobs that have not completed with these parameters and return the audit record.

    Jobs run concurrently and are recorded as they finish. A failed job is recorded with its
    `problem`, does not stop the others, and is retried on the next call.
    """
    spark = source.spark
    audit_store = Store(spark, f"{output_dir}/close")
    completed_jobs = audit_store.snapshot().marks
    futures = {}
    with ThreadPoolExecutor(len(JOBS)) as pool:
        for name, job in _build_jobs(parameters).items():
            if name in only and completed_jobs.get(name) != job.arguments:
                store = Store(spark, f"{output_dir}/{name}")
                run_job = inheritable_thread_target(spark)(_try_run_job)
                futures[pool.submit(run_job, source, store, job)] = (store, name, job)
        for future in as_completed(futures):
            (store, name, job), failure_reason = futures[future], future.result()
            audit_df = _entries(store, name, job, failure_reason)
            with audit_store.release(
                {name: None if failure_reason else job.arguments}
            ) as release:
                release.replace_partitions(RECORD, audit_df, "job", [name])
    return audit_store.read(RECORD)


def _build_jobs(parameters: CloseParameters) -> dict[str, _CloseJob]:
    run_sales = partial(commissions.run, period=parameters.sales_period)
    run_hotel = partial(
        billing.run,
        period=parameters.hotel_period,
        exchange_rate=parameters.exchange_rate,
    )
    run_payroll = partial(
        pay.run,
        period=parameters.payroll_period,
        transport=parameters.transport,
        meal=parameters.meal,
        run_day=parameters.payroll_run_day,
    )
    run_marina = partial(
        summary.run, period=parameters.marina_period, run_day=parameters.marina_run_day
    )
    return {
        "sales": _CloseJob(run_sales, (DETAIL, commissions.TOTALS, ERRORS)),
        "hotel": _CloseJob(run_hotel, (DETAIL, billing.POINTS, ERRORS)),
        "payroll": _CloseJob(run_payroll, (DETAIL, pay.RATINGS, ERRORS)),
        "marina": _CloseJob(run_marina, (summary.SUMMARIES, summary.RATINGS, ERRORS)),
    }


def _try_run_job(source: Extracts, store: Store, job: _CloseJob) -> str | None:
    """Run one job and return the reason it failed to publish, or None on success."""
    # The completion marker is committed with the job's outputs. It identifies a job that finished
    # just before an interruption, when its audit record had not yet been written.
    if store.snapshot().marks.get("closed") == job.arguments:
        return None
    try:
        return job.run(source, store, marks={"closed": job.arguments}).problem
    except Exception as error:
        logger.exception("The job for %s failed", store.path)
        return f"{type(error).__name__}: {error}"


def _entries(
    store: Store, name: str, job: _CloseJob, failure_reason: str | None
) -> DataFrame:
    snapshot = store.snapshot()
    empty_df = store.spark.range(0)
    count_dfs = [
        (empty_df if failure_reason else snapshot.read(table)).select(
            F.lit(name).alias("job"),
            F.lit(output).alias("output"),
            F.lit(failure_reason is None).alias("published"),
            F.count("*").alias("row_count"),
            F.lit(job.arguments).alias("arguments"),
            F.lit(failure_reason).cast("string").alias("problem"),
        )
        for output, table in zip(OUTPUTS, job.tables, strict=True)
    ]
    return reduce(DataFrame.union, count_dfs)
