"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.sample_data import write_edge_case_tables, write_empty_tables

_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # The optimising JIT compiler and call-site capture aren't worth the overhead on tiny inputs.
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def as_if_huge(session_settings, monkeypatch):
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    # The FINISH_ROWS patch target needs updating to match search.FINISH_ROWS.
    for constant_path, value in {
        "operators.search.MAX_CANDIDATE_BYTES": 3_000,
        "operators.search.MAX_TILE_QUERIES": 25,
        "operators.search.FINISH_ROWS": 2_000,
        "operators.als.BLOCK_CELLS": 3_000,
        "operators.als.CORE_CELLS": 20_000,
        "operators.co_rating.BLOCK_MOVIES": 16,
        "operators.co_rating.SHARD_ROWS": 700,
        "operators.co_rating.STRIP_CELLS": 300,
        "operators.explain.BUCKET_ROWS": 100,
        "operators.components.BUCKET_EDGES": 20,
        "sources.csv_files.MAX_WHOLE_FILE_BYTES": 100,
        "sources.key_index.BUCKET_ROWS": 10,
    }.items():
        monkeypatch.setattr(f"reelrank.{constant_path}", value)
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture(params=["small", "awkward", "awkward_as_if_huge", "empty"])
def data_dir(request):
    """Return the data directory for each scenario that a query must handle."""
    if request.param.endswith("as_if_huge"):
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param.split('_')[0]}_dir")
