"""Helpers for running batch functions in Spark tasks with bounded memory and disk usage."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.sources.folders import OwnedFolder
from monthfold.sources.scratch import materialize, get_checkpoint_folder

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip archive in the checkpoint folder."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was imported from an archive submitted with the job.
    if context in _shipped_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder = OwnedFolder(get_checkpoint_folder(spark), "package")
    folder.remove_at_exit()
    folder.create_file(f"{folder.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder.path}/{folder.name}.zip")
    _shipped_contexts.add(context)


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `size` bytes over a string or binary array, never splitting a value."""
    if not len(values):
        return
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    yield from map(
        slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(values)]
    )
    # Arrow's pool would otherwise retain the memory freed while processing the slices.
    pa.default_memory_pool().release_unused()


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a string or binary column one slice at a time."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply, return_type)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def release_memory() -> None:
    """Return freed memory to the OS; Arrow and the C allocator would otherwise retain it.

    Fitting or loading a model takes far more memory than the model itself, and the co-located JVM
    can use what is released.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [*map(pa.array, columns.values())], names=[*columns]
    )


class BoundedCache:
    """Caches up to `size` results of a function that maps a list of keys to a list of values.

    The function is not stored. Storing it would create a reference cycle with the cache's owner,
    keeping both in worker memory long after the query finishes.
    """

    def __init__(self, size: int = 400_000):
        self._size, self._known = size, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def apply(self, compute: Callable[[list], list], keys: list) -> list:
        values = [*map(self._known.get, keys)]
        misses = [index for index, value in enumerate(values) if value is None]
        new_keys = [keys[index] for index in misses]
        new_values = compute(new_keys) if misses else []
        for index, value in zip(misses, new_values, strict=True):
            values[index] = value
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known), len(self._known) + len(misses) - self._size)
        ):
            self._known.popitem()
        self._known.update(zip(new_keys, new_values))
        return values
