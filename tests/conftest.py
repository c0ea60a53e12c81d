import os
import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfline import storage
from shelfline.session import build_session
from tests.shop import ShopFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to check that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shop(spark, tmp_path) -> ShopFixture:
    return ShopFixture(spark, tmp_path)


@pytest.fixture(params=["arrow", "hadoop"])
def either_route(request, monkeypatch):
    """Run a test twice: with Arrow file system access and with the Hadoop fallback."""

    def reject_uri(uri: str):
        raise OSError("unknown scheme")

    if request.param == "hadoop":
        monkeypatch.setattr(storage, "fs", Mock(**{"FileSystem.from_uri": reject_uri}))
    return request.param


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of a test."""
    previous_values = []

    def set_config(overrides: dict) -> None:
        previous_values.extend((key, spark.conf.get(key, None)) for key in overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_config
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled_columns(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's plan."""

    def get_shuffled_columns(df) -> list[set[str]]:
        df.explain("formatted")
        inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    return get_shuffled_columns


@pytest.fixture
def executed_plans(spark):
    """Return a function that runs an action and lists its queries' physical plans in order."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    def capture_plans(action) -> list[str]:
        last_id = max((query.executionId() for query in list_executions()), default=-1)
        action()
        new_queries = (
            query for query in list_executions() if query.executionId() > last_id
        )
        return [query.physicalPlanDescription() for query in new_queries]

    return capture_plans
