"""Loading the staff change feed from JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators.statements import DELETE, INSERT, UPDATE
from monthfold.sources.schemas import SCHEMAS
from monthfold.sources.store import Store

CHANGES, QUARANTINE = "changes", "quarantine"
LOADED = "LOADED"
INVALID = "INVALID"
UNREADABLE = "UNREADABLE"


def read_change_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line into a change record with an `outcome`, keeping `raw_text` if it is rejected.

    A line is UNREADABLE if it is not JSON matching the declared schema. It is INVALID if it lacks a
    sequence number, timestamp or employee ID, or its before/after images contradict its operation.
    """
    schema = f"{SCHEMAS['empleado_cambio']}, _corrupt_record string"
    lines = spark.read.text(path).select(
        "value", F.from_json("value", schema).alias("change")
    )
    change = F.col("change")
    fields = [
        name
        for name in lines.schema["change"].dataType.names
        if name != "_corrupt_record"
    ]

    is_parsed = change.isNotNull() & change["_corrupt_record"].isNull()
    has_required_fields = change["seq"].isNotNull() & change["ts"].isNotNull()
    has_required_fields &= change["id_empleado"].isNotNull()
    has_old = change["antes"].isNotNull()
    has_new = change["despues"].isNotNull()
    expected_op = (
        F.when(has_old & has_new, UPDATE).when(has_old, DELETE).when(has_new, INSERT)
    )
    outcome = (
        F.when(~is_parsed, UNREADABLE)
        .when(has_required_fields & (change["op"] == expected_op), LOADED)
        .otherwise(INVALID)
    )
    return lines.select(
        *(F.when(is_parsed, change[name]).alias(name) for name in fields),
        outcome.alias("outcome"),
        F.when(outcome != LOADED, F.col("value")).alias("raw_text"),
    )


def load_changes(store: Store, lines: DataFrame) -> None:
    """Overwrite `changes` and `quarantine`, deduplicating changes but keeping all corrupt lines."""
    # Identical truncated lines may come from different changes, so do not deduplicate them.
    dedup_id = F.when(F.isnull("seq"), F.monotonically_increasing_id())
    deduplicated = lines.withColumn("_apart", dedup_id).distinct().drop("_apart")
    with store.release() as release:
        staged = release.stage(CHANGES, deduplicated, by="outcome")
        change_columns = lines.drop("outcome", "raw_text").columns
        release.replace(CHANGES, staged.only([LOADED]).select(change_columns))
        release.replace(QUARANTINE, staged.without([LOADED]))
