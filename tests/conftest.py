import os
from pathlib import Path

import pytest

from tests.samples import CLUSTER_LIKE_CONF, settings
from tillworks.session import build_session
from tillworks.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


# The suite runs thousands of tiny jobs, so per-job overhead and compilation dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -Xmn512m -XX:+UseTransparentHugePages "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks and stages, as a cluster does."""
    session = build_session(
        "local[*,2]",
        {
            **FAST_STARTUP_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            # DST skips midnight in this zone. Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
