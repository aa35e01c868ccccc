import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from monthfold import Extracts, Store, build_session
from monthfold.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.awkward import generate_edge_case_tables
from tests.support import write_extracts

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark options for the duration of the test."""
    original_values = {}

    def set_options(options):
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_options
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force small tables to use the execution strategies for large, skewed tables."""
    configure(
        {
            BROADCAST_BYTES.key: -1,
            HOT_KEY_ROWS.key: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run the test with both the small-table and the large-table execution strategies."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def extracts(spark, tmp_path_factory):
    """Return a factory that builds extracts from lists of rows. Omitted tables are empty."""

    def build(**tables):
        directory = tmp_path_factory.mktemp("extracts")
        write_extracts(directory, tables)
        return Extracts(spark, directory)

    return build


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_extracts(directory, generate_edge_case_tables(seed=1), files=3)
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Run the test on both the sample extracts and the edge-case extracts."""
    return request.getfixturevalue(f"{request.param}_dir")
