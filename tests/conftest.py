from __future__ import annotations

import logging
import os

import pytest

from tests import shops
from tillwise.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tillwise.session import build_session, temporary_settings
from tillwise.sources.scratch import CHECKPOINT_DIR_KEY

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def sliced(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def scattered(spark):
    """Disable partition coalescing and auto-broadcast so that small inputs shuffle across tasks, as on a cluster."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def passes(caplog):
    """Return a callable that counts the iterations logged by the graph operators so far."""
    caplog.set_level(logging.DEBUG, "tillwise.operators")
    return lambda: sum(
        record.name.startswith("tillwise.operators") for record in caplog.records
    )


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tidy_shop(tmp_path_factory) -> str:
    return shops.write(tmp_path_factory.mktemp("tidy"), shops.make_clean_tables())


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write(tmp_path_factory.mktemp("empty"), {})
