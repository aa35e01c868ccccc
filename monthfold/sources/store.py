"""Atomic publishing of a job's output tables.

Parquet folders are not transactional, and overwriting one exposes a partially written table to
readers. Instead, every write goes to a new folder, and a release commits by adding a small numbered
manifest that lists each table's folders. Readers use the latest manifest, so they see all of a
release or none of it, and a job that fails midway leaves the previous release intact.

    <root>/releases/0000000007.json
    <root>/data/<table>-<random>/[slot=<partition>/]part-*.parquet

A store supports one writer at a time. A release is rejected if a concurrent one commits first.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthfold.operators.keyed import last_per_key, anti_join
from monthfold.sources.folders import Folder, OwnedFolder
from monthfold.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# A column or expression to partition by, a single period used as a static partition for all rows,
# or None for an unpartitioned table.
Partitioning = Column | str | date | None

_PARTITION_COLUMN = "slot"
_PARTITION_GLOB = f"{_PARTITION_COLUMN}=*"
_PARALLEL_WRITES = 8


class Part(NamedTuple):
    """A folder of Parquet files, with its partition value if the table is partitioned."""

    folder: str
    partition: str | None = None

    @property
    def is_partitioned(self) -> bool:
        # The null partition has no value, so detect it by its subfolder.
        return self.partition is not None or "/" in self.folder


@dataclass(frozen=True)
class Table:
    """Metadata for a stored table. If `key` is set, later parts supersede earlier ones by key.

    A row whose `alive` column is false is a tombstone that marks its key as deleted. Tombstones
    and that column are both hidden from readers.
    """

    schema: StructType
    parts: tuple[Part, ...] = ()
    key: tuple[str, ...] = ()
    alive: str | None = None

    @property
    def partitions(self) -> set[str | None]:
        return {part.partition for part in self.parts}

    @property
    def layers(self) -> list[list[Part]]:
        """Parts grouped by write order: each partition's oldest, then its second oldest, etc."""
        by_partition = {}
        for part in self.parts:
            by_partition.setdefault(part.partition, []).append(part)
        return [[*filter(None, layer)] for layer in zip_longest(*by_partition.values())]

    def only(self, partitions: Collection[object]) -> "Table":
        """Return a copy of the table pruned to the given partitions."""
        selected = {None if value is None else str(value) for value in partitions}
        return replace(
            self, parts=tuple(part for part in self.parts if part.partition in selected)
        )

    def without(self, partitions: Collection[object]) -> "Table":
        return self.only(self.partitions - self.only(partitions).partitions)

    def select(self, columns: Sequence[str]) -> "Table":
        """Project the table to `columns` without rewriting files, e.g. to drop routing columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def followed_by(self, other: "Table", key: Sequence[str] = ()) -> "Table":
        """Concatenate the parts of both tables, which must have the same schema and layout."""
        expected = self.schema.simpleString()
        actual = other.schema.simpleString()
        if expected != actual:
            raise ValueError(f"rows of {actual} do not fit a table of {expected}")
        parts = self.parts + other.parts
        if len({part.is_partitioned for part in parts}) > 1:
            raise ValueError(
                "partitioned and unpartitioned rows cannot share a table, or a rerun would count "
                "some twice; give each job and each stream a store of its own"
            )
        return Table(other.schema, parts, tuple(key) or self.key, self.alive)


class Snapshot:
    """The tables as of one release, along with the jobs' progress markers in `marks`."""

    def __init__(
        self, data: Folder, number: int, tables: Mapping[str, Table], marks: Mapping
    ):
        self._data = data
        self.number = number
        self._tables = dict(tables)
        self.marks = dict(marks)

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> Table | None:
        return self._tables.get(name)

    def read(self, table: str | Table) -> DataFrame:
        """Read a table as a DataFrame. An empty table retains its schema."""
        resolved = self.table(table) if isinstance(table, str) else table
        if resolved is None:
            raise KeyError(f"table {table!r} has not been published")
        df = self._merged(resolved)
        return (
            df.filter(F.col(resolved.alive)).drop(resolved.alive)
            if resolved.alive
            else df
        )

    def stored(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame | None:
        """Read a table or the given partitions, or return None if nothing was written to them."""
        table = self.table(name)
        if table and partitions is not None:
            table = table.only(partitions)
        return self.read(table) if table and table.parts else None

    def _merged(self, table: Table) -> DataFrame:
        if not table.key or len(table.layers) < 2:
            return self._scan(table, table.parts)
        base, *updates = (self._scan(table, layer) for layer in table.layers)
        latest = updates[0]
        if len(updates) > 1:
            indexed = (
                df.withColumn("_age", F.lit(index)) for index, df in enumerate(updates)
            )
            latest = last_per_key(
                reduce(DataFrame.union, indexed), table.key, "_age"
            ).drop("_age")
        return anti_join(base, latest, table.key).unionByName(latest)

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        spark = self._data.spark
        if not parts:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            ]
            return spark.range(0).select(*nulls)
        paths = [f"{self._data.path}/{part.folder}" for part in parts]
        return spark.read.schema(table.schema).parquet(*paths)


class Release(Snapshot):
    """Changes to multiple tables that are committed atomically.

    Writes start immediately and run concurrently; reading a table blocks on its pending write.
    """

    def __init__(self, previous: Snapshot, pool: ThreadPoolExecutor):
        super().__init__(
            previous._data, previous.number + 1, previous._tables, previous.marks
        )
        self.withdrawn = False
        self._pool = pool
        self._running: dict[str, Future[Table]] = {}
        self._written: list[OwnedFolder] = []

    def table(self, name: str) -> Table | None:
        if name in self._running:
            self._tables[name] = self._running[name].result()
            del self._running[name]
        return super().table(name)

    def stage(self, name: str, df: DataFrame, by: Partitioning = None) -> Table:
        """Write `df`, partitioned on `by`, without adding its files to a table yet."""
        folder = OwnedFolder(self._data, name)
        self._written.append(folder)
        if by is None or isinstance(by, date):
            df.write.parquet(folder.path)
            return Table(df.schema, (Part(folder.name, by and str(by)),))
        partition_col = F.col(by) if isinstance(by, str) else by
        df.withColumn(_PARTITION_COLUMN, partition_col).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder.path)
        if not (subdirs := folder.names(_PARTITION_GLOB)):
            folder.remove()
        return Table(
            df.schema,
            tuple(
                Part(f"{folder.name}/{s}", _parse_partition_value(s)) for s in subdirs
            ),
        )

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        if self.table(name) is None:
            self._tables[name] = Table(StructType.fromDDL(schema))

    def replace(
        self, name: str, data: DataFrame | Table, by: Partitioning = None
    ) -> None:
        """Overwrite the whole table with `data`, even if `data` is empty."""
        self._change(name, data, by, lambda old, new: new)

    def append(
        self, name: str, data: DataFrame | Table, by: Partitioning = None
    ) -> None:
        """Append `data` to the table."""
        self._change(name, data, by, Table.followed_by)

    def replace_partitions(
        self,
        name: str,
        data: DataFrame | Table,
        by: Partitioning,
        partitions: Collection[object],
    ) -> None:
        """Overwrite only the listed partitions, clearing any that have no rows in `data`."""

        def overwrite_partitions(old: Table, new: Table) -> Table:
            return old.without(partitions).followed_by(new.only(partitions))

        self._change(name, data, by, overwrite_partitions)

    def upsert(
        self,
        name: str,
        data: DataFrame | Table,
        key: Sequence[str],
        by: Partitioning = None,
        max_parts: int = 12,
    ) -> None:
        """Insert or update by key. Keys must be unique in `data` and determine the value of `by`.

        Only `data` is written. A partition that has reached `max_parts` is compacted first.
        """
        table = self.table(name)
        if table and len(table.layers) >= max_parts:
            self.compact(name, max_parts, by)
        self._change(name, data, by, lambda old, new: old.followed_by(new, key))

    def compact(self, name: str, min_parts: int = 2, by: Partitioning = None) -> None:
        """Rewrite each partition that has at least `min_parts` parts as a single part.

        If the partition column is passed as `by`, they are all rewritten in one Spark job.
        """
        table = self.table(name)
        eligible_parts = (
            table.layers[min_parts - 1] if len(table.layers) >= min_parts else []
        )
        if eligible_parts and isinstance(by, Column | str):
            jobs = [([part.partition for part in eligible_parts], by)]
        else:
            jobs = [
                ([part.partition], _partition_literal(part)) for part in eligible_parts
            ]
        for partitions, partition_col in jobs:
            compacted = self.stage(
                name, self._merged(table.only(partitions)), partition_col
            )
            table = table.without(partitions).followed_by(compacted)
        self._tables[name] = table

    def withdraw(self) -> None:
        """Abort this release so that none of its changes are published."""
        self.withdrawn = True

    def _change(
        self,
        name: str,
        data: DataFrame | Table,
        by: Partitioning,
        combine: Callable[[Table, Table], Table],
    ) -> None:
        old = self.table(name) or Table(data.schema)

        @inheritable_thread_target(self._data.spark)
        def write() -> Table:
            return combine(
                old, data if isinstance(data, Table) else self.stage(name, data, by)
            )

        self._running[name] = self._pool.submit(write)

    def _listing(self) -> str:
        tables = {
            name: self.table(name) for name in sorted({*self._tables, *self._running})
        }
        table_metadata = {
            name: vars(table) | {"schema": table.schema.jsonValue()}
            for name, table in tables.items()
        }
        return json.dumps({"tables": table_metadata, "marks": self.marks})

    def _discard(self) -> None:
        self._pool.shutdown(cancel_futures=True)
        for folder in self._written:
            folder.remove()


class Store:
    """A versioned set of output tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._releases = Folder(spark, f"{self.path}/releases")
        self._data = Folder(spark, f"{self.path}/data")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        name = self._releases.last_name("[0-9]*.json")
        if name is None:
            return Snapshot(self._data, 0, {}, {})
        manifest = json.loads(self._releases.read_text(name))
        tables = {
            table: _table_from_metadata(**entry)
            for table, entry in manifest["tables"].items()
        }
        return Snapshot(
            self._data, int(name.removesuffix(".json")), tables, manifest["marks"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest release."""
        return self.snapshot().read(name)

    def create(self, schemas: Mapping[str, str]) -> None:
        """Publish an empty table for each entry in `schemas` that does not exist yet."""
        with self.release() as release:
            for name, schema in schemas.items():
                release.create(name, schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in a new release and return the stored result."""
        with self.release() as release:
            release.replace(name, df)
        return release.read(name)

    @contextmanager
    def release(self, marks: Mapping[str, object] | None = None) -> Iterator[Release]:
        """Open a release and commit it on exit, unless the block raises or calls `withdraw`."""
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            release = Release(self.snapshot(), pool)
            manifest = None
            try:
                yield release
                if not release.withdrawn:
                    release.marks.update(marks or {})
                    manifest = release._listing()
            finally:
                if manifest is None:
                    release._discard()
        if manifest is not None:
            self._releases.create_text(f"{release.number:010d}.json", manifest)
            logger.info("Published release %d of %s", release.number, self.path)

    def superseded(self) -> list[str]:
        """List the folders not referenced by the latest release, for a retention policy to expire.

        This includes the folders of any release still being written, so expire them by age.
        """
        tables = self.snapshot()._tables.values()
        referenced = {part.folder for table in tables for part in table.parts}
        parent_dirs = {folder.split("/")[0] for folder in referenced if "/" in folder}
        partition_dirs = {
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in self._data.child(parent).names(_PARTITION_GLOB)
        }
        unreferenced = {*self._data.names(), *partition_dirs} - parent_dirs - referenced
        return [f"{self._data.path}/{folder}" for folder in sorted(unreferenced)]


def create_temp_store(spark: SparkSession, name: str) -> Store:
    """Create an empty store in scratch space for outputs that need not outlive the application."""
    return Store(spark, create_scratch_folder(spark, name).path)


def _table_from_metadata(
    schema: dict, parts: list, key: list, alive: str | None = None
) -> Table:
    return Table(
        StructType.fromJson(schema), tuple(map(Part._make, parts)), tuple(key), alive
    )


def _partition_literal(part: Part) -> Column | None:
    return F.lit(part.partition).cast("string") if part.is_partitioned else None


def _parse_partition_value(folder_name: str) -> str | None:
    value = unquote(folder_name.removeprefix(f"{_PARTITION_COLUMN}="))
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value
