"""Helpers for building test data and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthfold.sources.schemas import SCHEMAS


def records(columns, *rows):
    """Build row dictionaries from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def codes(table, columns, *rows):
    """Build `catalogo` rows for one lookup table from tuples that start with the code."""
    return [{"tabla": table, **row} for row in records(f"codigo {columns}", *rows)]


def bands(table, value_column, *rows):
    """Build `tramo` rows for one band table from (lower bound, upper bound, value) tuples."""
    return [
        {"tabla": table, **row}
        for row in records(f"minimo maximo {value_column}", *rows)
    ]


def arrow_table(schema, rows):
    """Build an Arrow table from a Spark DDL schema and tuples or dicts; missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame, where `schema` is a DDL string or an extract name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def deliver(folder, schema, rows):
    """Write the rows to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir())):03d}.parquet"
    pq.write_table(arrow_table(SCHEMAS.get(schema, schema), rows), folder / file_name)


def write_extracts(folder, tables, files=1):
    for name in SCHEMAS:
        for file_index in range(files):
            deliver(
                folder / f"{name}.parquet",
                name,
                tables.get(name, [])[file_index::files],
            )


@contextmanager
def unreadable(files, keep_footers=False):
    """Temporarily corrupt Parquet files to verify that a job does not read them.

    With `keep_footers`, footer statistics remain readable but row groups do not.
    """
    originals = {path: path.read_bytes() for path in files}
    assert originals
    checksums = (path.with_name(f".{path.name}.crc") for path in originals)
    checksums = {path: path.read_bytes() for path in checksums if path.exists()}
    for path, content in originals.items():
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        path.write_bytes(
            footer.rjust(len(content), b"\xff") if keep_footers else b"not Parquet"
        )
    for path in checksums:
        path.unlink()
    try:
        yield
    finally:
        for path, content in (originals | checksums).items():
            path.write_bytes(content)


def to_multiset(rows, *columns):
    """Convert a DataFrame or row list to a multiset, rounding floats to ten significant digits."""
    if not isinstance(rows, list):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def read_store_contents(store, *table_names):
    """Return a multiset of rows for each named table, defaulting to all tables in the store."""
    snapshot = store.snapshot()
    return {
        name: to_multiset(snapshot.read(name)) for name in table_names or snapshot.names
    }


def list_table_files(store, table_name, partitions=None):
    """Return a stored table's Parquet files, optionally limited to the given partitions."""
    table = store.snapshot().table(table_name)
    parts = (table if partitions is None else table.only(partitions)).parts
    return {
        path
        for p in parts
        for path in Path(store.path, "data", p.folder).glob("*.parquet")
    }


def read_parquet_rows(files):
    """Read Parquet files into a list of row dictionaries."""
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def max_task_row_share(files):
    """Return the largest fraction of rows in the Parquet files written by a single Spark task."""
    rows_per_task = Counter()
    for path in files:
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return max(rows_per_task.values()) / rows_per_task.total()


def files_in_other_buckets(store, table, key):
    """Return a bucketed table's files, excluding the bucket that contains `key`."""
    snapshot = store.snapshot()
    key_buckets = table.touched(
        snapshot, store.spark.range(key, key + 1).toDF(table.key)
    )
    return list_table_files(store, table.name) - list_table_files(
        store, table.name, key_buckets
    )


def run_sql(folder, sql):
    """Run a DuckDB query over a folder of extracts and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
