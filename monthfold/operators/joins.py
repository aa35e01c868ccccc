"""Helpers for joining fact aggregates to entities and unioning tables with a source label."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import null_to_zero


def attach_aggregates(
    entities: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    *,
    active_only: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Join the named aggregates of `facts` to each entity, filling null aggregates with 0.

    With `active_only`, entities without facts are dropped. Facts are pre-aggregated to one row per
    key, so hot keys do not skew the join.
    """
    aggregated = facts.groupBy(*on).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = entities.join(aggregated, [*on], "inner" if active_only else "left")
    return joined.withColumns({name: null_to_zero(name) for name in aggregates})


def add_scalar_aggregate(
    df: DataFrame, name: str, facts: DataFrame, aggregate: Column
) -> DataFrame:
    """Add a global aggregate of `facts` to every row, computed once as a scalar subquery."""
    return df.withColumn(name, facts.agg(aggregate).scalar())


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, prepending a column with the source table's name. Missing columns are null."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
