"""Error logs for row-level failures that do not abort the job."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.lookups import OK, failed


def collect_lookup_errors(
    df: DataFrame, id_cols: Sequence[str], routines: Mapping[str, str]
) -> DataFrame:
    """Return one record per row and failed lookup, with `id_cols`, `routine` and `status`.

    `routines` maps each lookup to the name under which its failures are logged.
    """
    statuses = [
        F.col(f"{lookup}_status").alias(routine) for lookup, routine in routines.items()
    ]
    return (
        df.filter(reduce(operator.or_, map(failed, routines)))
        .unpivot([*id_cols], statuses, "routine", "status")
        .filter(F.col("status") != OK)
    )


def add_audit_columns(
    df: DataFrame, user: str | None = None, at: datetime | None = None
) -> DataFrame:
    """Add `run_user` and `logged_at`, defaulting to the session user and the current timestamp."""
    logged_at = (
        F.localtimestamp()
        if at is None
        else F.lit(at.isoformat()).cast("timestamp_ntz")
    )
    run_user = F.current_user() if user is None else F.lit(user)
    return df.withColumns({"run_user": run_user, "logged_at": logged_at})
