"""A Spark session tuned for the jobs, which also run unchanged on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of each expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A month-end close generates more classes than the default codegen cache holds, and with a
    # class loader per session, a stream would recompile its code on every start.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("monthfold").config(
        map={**_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
