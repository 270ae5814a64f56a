import os
from pathlib import Path

import pytest

from tests import sample_data
from tierwise.session import build_session
from tierwise.sources.outputs import OutputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs that do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose unintended shifts in wall-clock times.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder.at(spark, tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small datasets span multiple partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return sample_data.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **sample_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def extreme_data(tmp_path_factory):
    return sample_data.write_data_dir(
        tmp_path_factory.mktemp("extreme"), **sample_data.make_extreme_value_data()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return sample_data.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["whole", "split"])
def layout(request, monkeypatch):
    """Run a test with default limits, then with low limits that force partitioning of small datasets."""
    if request.param == "split":
        request.getfixturevalue("many_partitions")
        for name, limit in {
            "clustering.points.MAX_PARTITION_SITES": 70,
            "clustering.points.DIRECT_PARTITIONS": 4,
            "clustering.tiles.TILE_SITES": 40,
            "clustering.tiles.TILE_QUERIES": 150,
            "clustering.mean_shift.BROADCAST_SEEDS": 25,
            "clustering.mean_shift.MODE_CANDIDATES": 6,
            "clustering.ward.TILE_CLUSTERS": 80,
            "clustering.blocks.BLOCK_ROWS": 60,
            "components.EDGES_PER_TASK": 60,
        }.items():
            monkeypatch.setattr(f"tierwise.operators.{name}", limit)
