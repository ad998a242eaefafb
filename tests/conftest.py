"""Fixtures for Spark sessions, sample tables and query results precomputed in parallel."""

import os
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from billwright.cluster.session import build_session
from billwright.operators.skew import MAX_GROUP_ROWS_SETTING
from billwright.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import CachedQueryRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Tests run many small plans once each, so the optimising JIT isn't worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Hadoop spawns a process for each local file, so disable checksum and _SUCCESS files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-scale code paths: hot keys, no broadcasts, many tasks.

    It also uses an unusual time zone.
    """
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def estates(request, spark, strained_spark, tmp_path_factory):
    """Yield query runners for the sample, edge-case (on ``strained_spark``) and empty tables.

    The queries that the selected tests need are submitted up front: each test's ``query``
    parameter if it has one, otherwise its module's ``QUERIES``.
    """
    # Each JVM call must reacquire the GIL, and the default switch interval is 5 ms.
    sys.setswitchinterval(1e-4)
    pool = ThreadPoolExecutor(6)
    make_temp_dir = tmp_path_factory.mktemp
    runners = {
        "sample": CachedQueryRunner(
            spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), pool
        ),
        "awkward": CachedQueryRunner(
            strained_spark, awkward_tables.write(make_temp_dir("awkward")), pool
        ),
        "empty": CachedQueryRunner(
            spark, awkward_tables.write(make_temp_dir("empty"), {}), pool
        ),
    }
    for test in request.session.items:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if "estate" in params:
            query_names = (
                [params["query"]] if "query" in params else test.module.QUERIES
            )
            runners[params["estate"]].start(*query_names)
    yield runners
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward"])
def estate(request, estates):
    return estates[request.param]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
