"""Run SQL statements and record their function fallbacks in a single, sequentially numbered log.

Each statement is evaluated once and written to the store. Its result and its log entries are both
read from those files, so a failure is logged exactly once, regardless of rereads or task retries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.error_log import add_audit_columns
from monthfold.operators.ordered import add_row_numbers
from monthfold.plans.sql_functions.catalog import FALLBACKS_SCHEMA
from monthfold.sources.scratch import scratch_scope
from monthfold.sources.store import Store

RESULT, LOG = "result", "fallbacks"
_STATEMENTS = "statements run"
_LOGGED = "fallbacks logged"


def run_logged(
    store: Store,
    statement: str,
    subject: str,
    parameters: Mapping[str, object] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a SQL statement with `:name` parameters and `{name}` tables, and return all its rows.

    The functions must be registered as `traced`, and each call must be selected as a separate
    column, which is unwrapped to its value in the result. Arithmetic on a call fails analysis
    instead of bypassing the log; apply it to the returned DataFrame.

    The rows are published as `result`. One entry per call and failed lookup is appended to
    `fallbacks`, with the `statement` number and the row's integer `subject` column as `subject_id`.
    The `error_id` sequence continues without gaps. A failed statement commits nothing.
    """
    traced_df = store.spark.sql(statement, args=parameters, **tables)
    call_cols = [
        name
        for name, dtype in traced_df.dtypes
        if dtype.endswith(f",fallbacks:{FALLBACKS_SCHEMA}>")
    ]
    if not call_cols:
        raise ValueError(
            "no column of the statement is a call of a function registered as traced"
        )
    unwrapped_df = traced_df.withColumns(
        {name: traced_df[name]["value"] for name in call_cols}
        | {
            "_fallbacks": F.flatten(
                F.array_compact(F.array(*(traced_df[c].fallbacks for c in call_cols)))
            )
        }
    )
    with scratch_scope(), store.release() as release:
        statement_id = release.marks.get(_STATEMENTS, 0) + 1
        log_count = release.marks.get(_LOGGED, 0)
        staged_result = release.stage(RESULT, unwrapped_df)
        entries = release.read(staged_result).select(
            F.lit(statement_id).alias("statement"),
            F.inline("_fallbacks"),
            F.col(subject).cast("bigint").alias("subject_id"),
        )
        staged_log = release.stage(
            LOG,
            add_audit_columns(
                add_row_numbers(entries, "error_id", start=log_count + 1)
            ),
        )
        release.replace(RESULT, staged_result.select(traced_df.columns))
        release.append(LOG, staged_log)
        release.marks |= {
            _STATEMENTS: statement_id,
            _LOGGED: log_count + release.read(staged_log).count(),
        }
    return release.read(RESULT)
