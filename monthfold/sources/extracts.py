"""The input tables that every job reads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthfold.sources.folders import Folder
from monthfold.sources.inbox import file_stream
from monthfold.sources.order_book import OrderBook
from monthfold.sources.schemas import SCHEMAS

# A stream processes its backlog in micro-batches of up to this size.
BYTES_PER_BATCH = 32 * 1024**3


class Extracts:
    """Reader for a folder of extracts, each stored as a `<table>.parquet` file or subfolder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame | OrderBook] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._stand_ins = dict(overrides or {})
        if unknown_tables := sorted(self._stand_ins.keys() - SCHEMAS.keys()):
            raise ValueError(f"there is no extract called {', '.join(unknown_tables)}")

    def using(self, **tables: DataFrame | OrderBook) -> "Extracts":
        """Return a copy with some tables overridden, e.g. from a store, metastore or database."""
        return Extracts(self.spark, self.folder, self._stand_ins | tables)

    def table(self, name: str, months: Sequence[date] | None = None) -> DataFrame:
        """Read an extract with its declared schema, followed by any partition columns.

        `months` prunes the partitions of an order book. Other tables are read in full.
        """
        if (override := self._stand_ins.get(name)) is not None:
            return (
                override.read(months) if isinstance(override, OrderBook) else override
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(
        self, name: str, bytes_per_batch: int | None = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream an extract's files as they arrive, oldest first.

        A micro-batch contains at least one file, or all pending files if there is no size limit.
        """
        reader = file_stream(self.spark, SCHEMAS[name])
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        entry = f"{name}.parquet"
        if Folder(self.spark, self.folder).has_file(entry):
            # The streaming file source accepts a single file only through a glob pattern.
            entry = f"{{{entry}}}"
        return reader.parquet(f"{self.folder}/{entry}")

    def missing_columns(self) -> list[str]:
        """List declared columns missing from the existing files. Spark would read them as null."""
        entries = Folder(self.spark, self.folder).names("*.parquet")
        missing = []
        for name, schema in SCHEMAS.items():
            if f"{name}.parquet" not in entries:
                continue
            try:
                columns = self.spark.read.parquet(
                    f"{self.folder}/{name}.parquet"
                ).columns
            except AnalysisException as error:
                # A folder with no files yet has no schema to validate.
                if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    continue
                raise
            absent = set(StructType.fromDDL(schema).names) - {
                column.lower() for column in columns
            }
            missing += [f"{name}.{column}" for column in sorted(absent)]
        return missing

    def codes(self, name: str) -> DataFrame:
        """Return the named code lookup table from `catalogo`."""
        return self.table("catalogo").filter(F.col("tabla") == name)

    def bands(self, name: str) -> DataFrame:
        """Return the named band (range lookup) table from `tramo`."""
        return self.table("tramo").filter(F.col("tabla") == name)
