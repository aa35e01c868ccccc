"""Exactly-once publishing of a stream's micro-batches to a store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from monthfold.settings import SHUFFLE_PARTITIONS
from monthfold.sources.scratch import scratch_scope
from monthfold.sources.store import Release, Store

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def publish_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Release, DataFrame], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` to publish each micro-batch as one release.

    The query processes all available data and stops, unless `every` sets a trigger interval. Its
    checkpoint is kept in the store, so a restart resumes where it left off. Each release records
    its batch ID, which makes writes idempotent: a batch that Spark replays after a crash is not
    written again.
    """
    marker_key = f"last batch of {name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.release({marker_key: batch_id}) as release:
            last_batch_id = release.marks.get(marker_key, -1)
            if batch_id > last_batch_id:
                write_batch(release, batch_df)
            elif batch_id == last_batch_id:
                release.withdraw()
                # A replayed batch must still run, or Spark would not commit its state updates.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {name} is older than its stored tables"
                )

    writer = stream.writeStream.outputMode(mode).foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(store.spark, _state_options(store.spark)):
        return writer.start(checkpointLocation=f"{store.path}/checkpoints/{name}")


def _state_options(spark: SparkSession) -> dict[str, str]:
    # State has an entry per order, change or seller and never expires, so keep it off-heap.
    options = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    # State partitions are never coalesced, and Spark's default is far too high for one machine.
    if spark.sparkContext.master.startswith("local"):
        options[SHUFFLE_PARTITIONS.key] = str(spark.sparkContext.defaultParallelism)
    return options


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
