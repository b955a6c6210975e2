import os

import pytest

from tallyline.session import build_session
from tallyline.sources.archive import Archive
from tests.odd_lines import generate_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # As on a cluster, Python workers cannot import the library from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Far from UTC, to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """A session that plans as if all tables were large: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    return Archive(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="session")
def odd(large, tmp_path_factory):
    return Archive(
        large,
        write_archive(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Archive(spark, write_archive(tmp_path_factory.mktemp("empty")))
