"""Convert small Python collections, such as job parameters, to Spark literals and DataFrames."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build a typed array literal, sent to the JVM in a single call regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame from `rows` that can be evaluated without starting Python workers."""
    rows_array = literal_array(rows, f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def literal_map(
    entries: Mapping[object, object], key_type: str, value_type: str
) -> Column:
    """Build a typed map literal."""
    keys = literal_array([*entries], key_type)
    return F.map_from_arrays(keys, literal_array([*entries.values()], value_type))
