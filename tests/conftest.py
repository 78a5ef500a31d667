import os
from contextlib import ExitStack
from pathlib import Path

import hypothesis
import pytest

from routeledger import clock
from routeledger.session import build_session, settings_changed
from tests.odd_rows import generate_edge_case_feeds
from tests.support import AS_OF_DATE, write_feeds

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")

clock.freeze_date(AS_OF_DATE)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny plans, on which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_changed(spark, settings))


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=1)
    )
