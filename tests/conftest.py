"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from basketmine.operators import (
    baskets,
    counting,
    depth_first,
    neighbours,
    pairs,
    sequences,
    two_pass,
)
from basketmine.sources import scratch
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The tests run thousands of tiny jobs, so compilation and file creation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Four cores, with one retry per failed task.
    session = (
        SparkSession.builder.master("local[4,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def data_dir_for_scale(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["usual_limits", "tight_limits"])
def any_limits(request, monkeypatch, spark):
    """Run a test twice: with default limits, and with limits low enough to trigger the large-input code paths."""
    if request.param == "tight_limits":
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(counting, "TRIE_VOLUME", 30)
        monkeypatch.setattr(counting, "VISIT_VOLUME", 60)
        monkeypatch.setattr(depth_first, "PROJECTION_VOLUME", 50)
        monkeypatch.setattr(two_pass, "CHUNK_VOLUME", 120)
        monkeypatch.setattr(baskets, "LONG_BASKET", 5)
        monkeypatch.setattr(pairs, "TILE", 3)
        monkeypatch.setattr(sequences, "SLICE_PURCHASES", 4)
        monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 7)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_tasks(monkeypatch, spark):
    """Target 1,000 rows per task and prevent Spark from automatically coalescing small partitions."""
    monkeypatch.setattr(scratch, "TASK_ROWS", 1_000, raising=False)
    config_keys = [
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "spark.sql.files.openCostInBytes",
    ]
    for key in config_keys:
        spark.conf.set(key, 1)
    yield
    for key in config_keys:
        spark.conf.unset(key)
