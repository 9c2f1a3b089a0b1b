import os

import pytest

from reeltally.session import build_session
from tests import sample_tables
from tests.plan_watch import refuse_steps_that_do_not_scale, watching_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            # Disable the C2 JIT compiler, which is too slow for hundreds of tiny test queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with watching_plans(refuse_steps_that_do_not_scale):
        yield session


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Directory of realistic tables with a few thousand players."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, duplicates and bin boundary values."""
    return sample_tables.write(
        tmp_path_factory.mktemp("odd"), sample_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plans(spark):
    """Capture the physical plan of every write or collect in the test, in execution order."""
    captured_plans = []
    with watching_plans(captured_plans.append):
        yield captured_plans
