"""Exporting a table as a globally sorted set of files."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_dataframe
from monthfold.settings import SHUFFLE_PARTITIONS
from monthfold.sources.store import Store

# Spark pads part file numbers to five digits, so more files than this would not sort by name.
_MAX_FILES = 100_000


def export_sorted(
    store: Store,
    name: str,
    df: DataFrame,
    order: Sequence[str],
    files: int | None = None,
) -> None:
    """Publish `df` sorted ascending, nulls last, across files read in file name order.

    `files` sets the number of files and defaults to the number of shuffle partitions.
    """
    files = files or max(2, SHUFFLE_PARTITIONS.of(store.spark))
    sort_keys = [F.col(column).asc_nulls_last() for column in order]
    partitioned = df.repartitionByRange(min(files, _MAX_FILES), *sort_keys)
    store.replace(name, partitioned.sortWithinPartitions(*sort_keys))


def read_export(store: Store, name: str) -> DataFrame:
    """Read an export, adding each row's 1-based `line_number` across the files in name order."""
    exported = store.read(name)
    with_metadata = exported.select("*", "_metadata.file_name", "_metadata.row_index")
    # The data collected here and broadcast below has one row per file, so at most _MAX_FILES rows.
    row_counts = dict(sorted(with_metadata.groupBy("file_name").count().collect()))
    first_lines = zip(
        row_counts, accumulate(row_counts.values(), initial=1), strict=False
    )
    offsets = literal_dataframe(
        store.spark,
        [{"file_name": file, "first_line": line} for file, line in first_lines],
        "file_name string, first_line bigint",
    )
    line_number = (F.col("first_line") + F.col("row_index")).alias("line_number")
    return with_metadata.join(F.broadcast(offsets), "file_name").select(
        line_number, *exported.columns
    )
