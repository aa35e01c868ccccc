from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from monthfold.sources.scratch import materialize, scratch_scope, get_checkpoint_folder


def input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = input_files(materialize(spark.range(5)))
    assert files and all(
        f.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for f in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope():
        scoped_files = input_files(materialize(spark.range(5)))
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 5


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
