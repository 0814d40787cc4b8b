import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strandwork.plans import scratch
from strandwork.plans.joins import BROADCAST_SETTING
from strandwork.session import STARTUP_SETTINGS
from tests.support import get_physical_plan, settings

# Tests run many short jobs, which finish sooner with the JIT limited to the C1 compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(scratch.CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the folder containing study tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def without_broadcast(spark):
    """Disable broadcast joins to exercise the code path used when both sides are large."""
    with settings(
        spark, {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Force Spark to read even small text files as many input splits."""
    split_settings = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, split_settings):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of each intermediate table written while the fixture is active."""

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    plans, original_write = [], scratch._write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write", capture_plan_and_write)
        yield plans
