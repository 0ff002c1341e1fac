from __future__ import annotations

import os
from functools import partial

import pytest

from storytide.session import build_session
from storytide.sources.store import Store
from tests import made_up
from tests.compare import run_concurrently
from tests.scenarios import World

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Tests run many small jobs, which are faster with only the C1 JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Results must not depend on the time zone. This one enters DST within the sample date range.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_sample(small_sample, tmp_path_factory) -> str:
    """Return the path to a copy of the small sample with edge-case rows added to every table."""
    folder = tmp_path_factory.mktemp("odd")
    return made_up.write_tables(
        folder, base=small_sample, **made_up.make_edge_case_rows()
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="module")
def scenario_outcomes(request, spark, tmp_path_factory):
    """Run the module's selected scenarios concurrently and return the completed futures by name."""
    tests = [
        item.function for item in request.session.items if item.module is request.module
    ]
    scenarios = [test.check for test in tests if hasattr(test, "check")]
    envs = [World(spark, tmp_path_factory.mktemp("world")) for _ in scenarios]
    return run_concurrently(
        {fn.__name__: partial(fn, env) for fn, env in zip(scenarios, envs)}
    )
