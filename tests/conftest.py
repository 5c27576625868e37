import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_feeds
from tests.rows import stored
from wattledger.session import local_session
from wattledger.sources.feeds import Feeds
from wattledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Compilation dominates the runtime of hundreds of tiny queries, so use only the C1 JIT compiler.
            "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use neither UTC nor London, so tests catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark) -> Feeds:
    """Provide realistic feeds for a dozen markets."""
    return Feeds(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Feeds:
    """Provide small feeds that cover edge cases."""
    return stored(spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_feeds())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
