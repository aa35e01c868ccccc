"""The staff change feed.

Changes are applied in `seq` order, regardless of arrival order. Rows with the same `seq` are
duplicates. Changes can be lost, so an insert may target an existing employee and an update may
target a missing one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.operators.statements import DELETE, INSERT, OPERATIONS, holds

# Minimum starting salary for new hires.
MINIMUM_SALARY = 1000


def is_known_op() -> Column:
    """Check whether a change is an insert, an update or a delete."""
    return holds(F.col("op").isin(*OPERATIONS))


def is_underpaid_hire() -> Column:
    """Check whether a change is an insert with a salary below the minimum."""
    return holds(
        (F.col("op") == INSERT) & (F.col("despues.sueldo_base") < MINIMUM_SALARY)
    )


def read_changes(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the changes that have a known operation, without deduplicating.

    `nombre`, `sueldo_base` and `present` hold the state after the change, with the minimum salary
    applied to hires; `raised` flags the adjusted rows. `old_name` and `old_salary` are passed
    through as submitted. Any `extra_cols` from the feed are appended.
    """
    submitted_salary = F.col("despues.sueldo_base")
    below_minimum = is_underpaid_hire()
    return feed.filter(is_known_op()).select(
        "seq",
        "id_sentencia",
        "op",
        "ts",
        "id_empleado",
        F.col("antes.nombre").alias("old_name"),
        F.col("antes.sueldo_base").alias("old_salary"),
        F.col("despues.nombre").alias("nombre"),
        submitted_salary.alias("new_salary"),
        F.when(below_minimum, MINIMUM_SALARY)
        .otherwise(submitted_salary)
        .alias("sueldo_base"),
        below_minimum.alias("raised"),
        (F.col("op") != DELETE).alias("present"),
        *extra_cols,
    )
