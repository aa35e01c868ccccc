"""Size thresholds for choosing physical execution strategies. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast up to this estimated size, and shuffled beyond it.
BROADCAST_BYTES = Setting("spark.monthfold.broadcastBytes", 16 * 1024 * 1024)

# Maximum size of the Bloom filter used to match a batch that is too large to broadcast.
BLOOM_BYTES = Setting("spark.monthfold.bloomBytes", 64 * 1024 * 1024)

# Target number of rows per bucket in a hash-bucketed table.
BUCKET_ROWS = Setting("spark.monthfold.bucketRows", 2_000_000)

# A key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Setting("spark.monthfold.hotKeyRows", 50_000)

# A band table of up to this many rows is inlined as a CASE expression.
INLINE_BANDS = Setting("spark.monthfold.inlineBands", 64)

# A larger band table uses binary search up to this many rows, and a sorted scan beyond that.
SEARCHED_BANDS = Setting("spark.monthfold.searchedBands", 20_000)

# A price list of up to this many codes is inlined as a map literal; a larger one is joined.
INLINE_CODES = Setting("spark.monthfold.inlineCodes", 256)

# With more tasks than this, rows are repartitioned by period before they are written.
SCATTERED_WRITE_TASKS = Setting("spark.monthfold.scatteredWriteTasks", 1000)

# Target input file bytes per task for operations that hold their rows in memory.
TASK_BYTES = Setting("spark.monthfold.taskBytes", 8 * 1024 * 1024)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
