from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartmill.session import CHECKPOINT_DIR, build_session
from tests.support.awkward import generate_edge_case_shop
from tests.support.results import LARGE_DATA_CONF, settings
from tests.support.tables import SMALL_SHOP, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of the supplied shop datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def make_shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes ``SMALL_SHOP``, with any table overrides, to a new directory."""
    return lambda **tables: write_shop(
        tmp_path_factory.mktemp("shop"), **{**SMALL_SHOP, **tables}
    )


@pytest.fixture(scope="session")
def small(make_shop: Callable[..., str]) -> str:
    return make_shop()


@pytest.fixture(scope="session")
def awkward(make_shop: Callable[..., str]) -> str:
    return make_shop(**generate_edge_case_shop())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return the path of a job output directory that does not exist yet."""
    return str(tmp_path / "out")
