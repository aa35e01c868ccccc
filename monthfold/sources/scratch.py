"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from monthfold.sources.folders import Folder, OwnedFolder

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="monthfold-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        path = context.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, name: str) -> Folder:
    """Create a scratch folder under the checkpoint folder.

    It is removed when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    folder = OwnedFolder(get_checkpoint_folder(spark), name)
    scoped_folders = _scope.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics. Pass `reader` to read in
    another session: a stateful stream's micro-batch session has adaptive query execution disabled.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'scratch').path}/rows"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and remove them on exit."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
