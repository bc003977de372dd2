import os
from pathlib import Path

import pytest

from renalflow.session import build_session
from renalflow.sources.folder import Folder
from tests.stops import publish_unless_stopped
from tests.ward import make_arrow_table, make_messy_ward, make_small_ward, write_ward

# The suite runs thousands of tiny jobs, which do not benefit from the optimising JIT compiler,
# checksum files, or separate workers and class loaders for every stream.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,2]", FAST_STARTUP_CONF | conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_unless_stopped)
        yield


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_blocks(set_conf):
    """Reduce block sizes so that the ordered operators split even small test groups."""
    set_conf({"spark.renalflow.blockIds": "3", "spark.renalflow.blockSeconds": "60"})


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory) -> str:
    return write_ward(tmp_path_factory.mktemp("small"), make_small_ward())


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    return write_ward(tmp_path_factory.mktemp("messy"), make_messy_ward(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_ward(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def ward(tmp_path):
    """Return a factory that writes the named tables (others empty) and returns their directory."""
    return lambda **tables: write_ward(tmp_path / "ward", tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
