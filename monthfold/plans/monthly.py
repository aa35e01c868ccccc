"""Publishing logic for month-end jobs: single-month refreshes and multi-month backfills.

The sales, hotel and payroll jobs share a structure. Each computes a detail table with a
`month_start` column and a status for every lookup, then derives a second table and an error log
from it. A job may also define a strict lookup whose failure blocks publishing the month.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.periods import MONTH_COLUMN
from monthfold.operators.error_log import collect_lookup_errors
from monthfold.operators.lookups import failed
from monthfold.operators.ordered import add_row_numbers, add_window_aggregates, total
from monthfold.operators.skew import repartition_for_write, estimate_num_tasks
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Release, Snapshot, Store

logger = logging.getLogger(__name__)

DETAIL = "detail"
ERRORS = "errors"
WITHHELD = "withheld"
_PUBLISHED_PREFIX = "published "


@dataclass(frozen=True)
class JobRun:
    """The result of a job run: its detail rows and, if it was not published, the reason."""

    detail: DataFrame
    problem: str | None = None

    @property
    def published(self) -> bool:
        return self.problem is None

    @classmethod
    def refused(cls, detail: DataFrame, problem: str) -> "JobRun":
        logger.error("Nothing was published: %s", problem)
        return cls(detail, problem)


@dataclass(frozen=True)
class MonthlyJob:
    """Derives and publishes the outputs of a month-end job from its detail rows."""

    second_table: str
    derive: Callable[[DataFrame], DataFrame]
    # The detail columns copied to each error entry, and the routine name logged for each lookup.
    error_columns: Sequence[str]
    routines: Mapping[str, str]
    # Whether error ids are ordered by the first of `error_columns`, then by position in `routines`.
    errors_in_order: bool = False
    annotate_errors: Callable[[DataFrame], DataFrame] = lambda errors: errors
    strict_lookup: str | None = None
    # Whether detail tasks are already bounded in size, so no repartition is needed before writing.
    sizes_its_tasks: bool = False

    def errors(self, detail: DataFrame) -> DataFrame:
        """Return one error entry per detail row and lookup that fell back to its default."""
        entries = collect_lookup_errors(
            detail, [MONTH_COLUMN, *self.error_columns], self.routines
        )
        return self.annotate_errors(entries)

    def numbered_errors(self, detail: DataFrame, start: int = 1) -> DataFrame:
        """Return the error log with a sequential `error_id` beginning at `start`."""
        order_by = [self._error_order()] if self.errors_in_order else []
        return add_row_numbers(self.errors(detail), "error_id", order_by, start)

    def refresh(
        self,
        store: Store,
        detail: DataFrame,
        month: date,
        marks: Mapping[str, object] | None = None,
    ) -> JobRun:
        """Overwrite all three outputs with one month's results, unless the strict lookup fails.

        The tables use the same layout as a backfill, and a later backfill restores the other months.
        """
        with scratch_scope(), store.release(marks) as release:
            release.replace(DETAIL, detail, month)
            written_df = release.read(DETAIL)
            if failures_by_month := self._blocked(written_df):
                release.withdraw()
                return JobRun.refused(
                    detail, self._describe(sum(failures_by_month.values()))
                )
            release.replace(self.second_table, self.derive(written_df), month)
            release.replace(ERRORS, self.numbered_errors(written_df), month)
            if withheld := release.table(WITHHELD):
                release.replace(WITHHELD, withheld.only([]))
            release.marks = {
                k: v
                for k, v in release.marks.items()
                if not k.startswith(_PUBLISHED_PREFIX)
            }
            mark_published(release, [month])
        return JobRun(written_df)

    def backfill(
        self,
        store: Store,
        compute_detail: Callable[[Sequence[date]], DataFrame],
        months: Sequence[date],
        *,
        rerun: bool = False,
        months_per_pass: int = 24,
    ) -> list[date]:
        """Write the outputs for `months`, partitioned by month, and return the withheld months.

        Each batch reads the inputs once for all of its months and is published independently, so a
        restart resumes where the last run stopped. Published months are recomputed only with
        `rerun`. If a month's strict lookup fails, its rows go to the `withheld` table for
        inspection, and any previously published data for that month is preserved.
        """
        withheld_months = []
        for batch in get_pending_batches(store, months, months_per_pass, rerun):
            withheld_months += self._store_months(store, compute_detail(batch), batch)
        return withheld_months

    def _store_months(
        self, store: Store, detail: DataFrame, months: Sequence[date]
    ) -> list[date]:
        is_large = not self.sizes_its_tasks and estimate_num_tasks(detail) is not None
        with scratch_scope(), store.release() as release:
            staged = release.stage(
                DETAIL,
                repartition_for_write(detail, MONTH_COLUMN, is_large),
                by=MONTH_COLUMN,
            )
            failures_by_month = self._blocked(release.read(staged))
            valid_months = [month for month in months if month not in failures_by_month]
            valid_df = release.read(staged.only(valid_months))
            derived_df = repartition_for_write(self.derive(valid_df), MONTH_COLUMN)
            release.replace_partitions(DETAIL, staged, MONTH_COLUMN, valid_months)
            release.replace_partitions(
                self.second_table, derived_df, MONTH_COLUMN, valid_months
            )
            release.replace_partitions(
                ERRORS, self._errors_by_month(valid_df), MONTH_COLUMN, valid_months
            )
            release.replace_partitions(
                WITHHELD, staged.without(valid_months), MONTH_COLUMN, months
            )
            mark_published(release, valid_months)
        for month, row_count in sorted(failures_by_month.items()):
            logger.error(
                "The month of %s was withheld: %s", month, self._describe(row_count)
            )
        return sorted(failures_by_month)

    def _errors_by_month(self, detail: DataFrame) -> DataFrame:
        """Return the error log with a sequential `error_id` that restarts at 1 each month."""
        # Numbering scans its input up to four times, so materialize the error rows first.
        errors = materialize(self.errors(detail))
        keyed_df = errors.withColumn("_order", self._error_order())
        numbered_df = add_window_aggregates(
            keyed_df, [MONTH_COLUMN], ["_order"], error_id=total(F.lit(1))
        )
        return numbered_df.select("error_id", *errors.columns)

    def _error_order(self) -> Column:
        routine_position = F.array_position(
            F.lit([*self.routines.values()]), F.col("routine")
        )
        return F.struct(self.error_columns[0], routine_position)

    def _blocked(self, detail: DataFrame) -> dict[date, int]:
        """Count the rows that failed the strict lookup by month, omitting months with no failures."""
        if self.strict_lookup is None:
            return {}
        return dict(
            detail.filter(failed(self.strict_lookup))
            .groupBy(MONTH_COLUMN)
            .count()
            .collect()
        )

    def _describe(self, row_count: int) -> str:
        return f"{row_count} row(s) did not find exactly one {self.strict_lookup}"


def mark_published(release: Release, periods: Sequence[object]) -> None:
    """Mark the given periods as published by this release."""
    release.marks.update(
        {f"{_PUBLISHED_PREFIX}{period}": release.number for period in periods}
    )


def get_published_release(snapshot: Snapshot, period: object) -> int | None:
    """Return the release number of a period's current outputs, or None if it is unpublished."""
    return snapshot.marks.get(f"{_PUBLISHED_PREFIX}{period}")


def is_published(snapshot: Snapshot, period: object) -> bool:
    return get_published_release(snapshot, period) is not None


def get_pending_batches(
    store: Store, periods: Sequence, batch_size: int, rerun: bool = False
) -> list[list]:
    """Split the pending periods into batches of at most `batch_size`.

    A new store always gets at least one batch, possibly empty, so that its tables are created.
    """
    snapshot = store.snapshot()
    pending = [
        p for p in dict.fromkeys(periods) if rerun or not is_published(snapshot, p)
    ]
    batches = [
        pending[offset : offset + batch_size]
        for offset in range(0, len(pending), batch_size)
    ]
    return batches if batches or snapshot.number else [[]]


def months_in(df: DataFrame, month_col: Column) -> list[date]:
    """Return the sorted distinct non-null months. Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(month_col).dropna().distinct().collect())


def read_latest_detail(store: Store) -> DataFrame:
    """Read the backfilled detail rows from each month's latest run, published or withheld."""
    snapshot = store.snapshot()
    detail = snapshot.table(DETAIL)
    withheld = snapshot.table(WITHHELD) or detail.only([])
    return snapshot.read(detail.without(withheld.partitions).followed_by(withheld))
