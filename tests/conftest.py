from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from nightledger.operators.skew import SKEW_THRESHOLD_SETTING
from nightledger.session import build_session
from tests.support import new_session
from tests.unruly_night import write_edge_case_capture

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with daylight saving to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def largest(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> str:
    return write_edge_case_capture(tmp_path_factory.mktemp("unruly"), seed=1)


@pytest.fixture(scope="session")
def spark_as_at_scale(spark):
    """A session that forces large-scale code paths on small data: no broadcasts, and most keys count as skewed."""
    return new_session(
        spark,
        {SKEW_THRESHOLD_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture(scope="session")
def nights(spark, spark_as_at_scale, sample, largest, unruly):
    """Map each dataset name to its session and capture path. The edge-case dataset uses large-scale code paths."""
    return {
        "sample": (spark, sample),
        "largest": (spark, largest),
        "unruly": (spark_as_at_scale, unruly),
    }


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a module's tests that use this fixture concurrently, since one query on small data leaves most cores idle.

    These tests may be parametrized and may use module- or session-scoped fixtures.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        for test in request.session.items:
            if (
                test.module is request.module
                and request.fixturename in test.fixturenames
            ):
                params = test.callspec.params if hasattr(test, "callspec") else {}
                arg_names = inspect.signature(test.function).parameters
                fixtures = {
                    name: request.getfixturevalue(name)
                    for name in arg_names
                    if name not in params
                }
                test.stash[_FUTURE_KEY] = pool.submit(
                    test.function, **params, **fixtures
                )
        yield
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """If a test was already submitted to the thread pool, wait for its result instead of calling it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
