"""Atomic file delivery to a stream, so that a delivery is never split across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from monthfold.sources.folders import Folder, OwnedFolder


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a streaming file reader with the given schema."""
    # By default Spark would ignore a file that is a week older than the newest it has seen.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


class Inbox:
    """A landing folder in which all the files of a delivery become visible atomically.

    A delivery is written to a staging folder that the stream does not read and is then renamed.
    The file system must support atomic folder renames, as HDFS and local disks do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def stream(self, schema: str) -> DataFrame:
        """Read the deliveries as a stream. Each micro-batch contains all pending deliveries."""
        return file_stream(self.folder.spark, schema).parquet(
            f"{self.folder.path}/arrived-*"
        )

    def is_empty(self) -> bool:
        """Return True if nothing has ever been delivered."""
        return not self.folder.names("arrived-*")

    def deliver(self, df: DataFrame) -> None:
        """Write `df` as a single delivery."""
        staging_folder = OwnedFolder(self.folder, "delivery")
        df.write.parquet(staging_folder.path)
        self.accept(staging_folder.name)

    def accept(self, name: str) -> None:
        """Publish a fully written subfolder of Parquet files as a delivery."""
        self.folder.rename(name, OwnedFolder(self.folder, "arrived").name)
