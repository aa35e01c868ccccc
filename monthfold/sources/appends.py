"""Append-only INSERT into a stored table: with all columns, with a column list, or from a query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from monthfold.sources.store import Store


def append_rows(
    store: Store, name: str, df: DataFrame, columns: Sequence[str] | None = None
) -> None:
    """Append rows to a table, matching columns by position rather than by name.

    `columns` lists the target columns (default: all); unlisted columns are null. An unknown
    column, a column count mismatch or an incompatible type rejects the whole batch.
    """
    with store.release() as release:
        schema = release.read(name).schema
        columns = schema.names if columns is None else [*columns]
        if unknown_columns := [
            column for column in columns if column not in schema.names
        ]:
            raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
        if len(set(columns)) != len(columns):
            raise ValueError(f"a column of {name} is listed twice")
        if len(df.columns) != len(columns):
            raise ValueError(
                f"expected {len(columns)} columns for {name}, got {len(df.columns)}"
            )
        release.append(name, df.toDF(*columns).to(schema.toNullable()))


def append_query(
    store: Store,
    name: str,
    query: str,
    parameters: dict | None = None,
    **tables: DataFrame,
) -> None:
    """Run SQL with `:name` parameters and `{name}` tables, and append the result by position."""
    append_rows(store, name, store.spark.sql(query, args=parameters, **tables))
