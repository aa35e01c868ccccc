"""Incremental totals over the latest version of each key, maintained with signed deltas.

When a key gets a newer version, a total changes by the new value minus the old. Spark's built-in
streaming aggregations emit only the new value, so the old one would need a lookup in a stored
table. Here the stateful operator emits the delta, so a batch's cost depends only on its own keys.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

# Keys that differ only in this many low bits share a state entry, and thus one Python UDF call.
_SHARED_BITS = 8


def compute_signed_deltas(
    versions: DataFrame, key: str, order_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return a stream of deltas that sum to `value_columns` totals over each key's latest version.

    The latest version has the highest `order_column`, so late or duplicate versions have no effect.
    The key, order and value columns must be non-null integers or booleans.
    """
    columns = [key, order_column, *value_columns]

    # Nested so that they are pickled by value and executors do not need this package installed.
    def get_latest_per_key(rows: np.ndarray) -> np.ndarray:
        descending = rows[np.argsort(rows[:, 1])[::-1]]
        return descending[np.unique(descending[:, 0], return_index=True)[1]]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep each key's latest version before the shuffle, to avoid skew from hot keys."""
        for batch in batches:
            yield pa.record_batch(
                [*get_latest_per_key(np.column_stack(batch.columns)).T], columns
            )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes = state.get[0] if state.exists else b""
        before = after = np.frombuffer(state_bytes, "<i8").reshape(-1, len(columns))
        for pdf in batches:
            after = get_latest_per_key(np.vstack([after, pdf[columns].to_numpy()]))
        state.update((after.astype("<i8").tobytes(),))
        if (delta := after[:, 2:].sum(axis=0) - before[:, 2:].sum(axis=0)).any():
            yield pd.DataFrame([delta], columns=value_columns)

    bigint_df = versions.select([F.col(name).cast("bigint") for name in columns])
    output_schema = ", ".join(f"`{name}` bigint" for name in value_columns)
    return (
        bigint_df.mapInArrow(deduplicate_batches, bigint_df.schema.toNullable())
        .withColumn("_entry", F.shiftright(key, _SHARED_BITS))
        .groupBy("_entry")
        .applyInPandasWithState(
            update_state, output_schema, "versions binary", "append", "NoTimeout"
        )
    )
