"""Shared Spark session and bank dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.settlement.engine import STRETCH_SETTING
from tallyhouse.plans.ordered import SLICE_ROWS_SETTING
from tests.support.odd_bank import EdgeCaseBankGenerator
from tests.support.tables import write_bank

SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has DST and a half-hour offset; neither may affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable) -> None:
    """Force large-table code paths on small tables: split keys and disable partition coalescing."""
    configure(SLICE_ROWS_SETTING, 4)
    configure(STRETCH_SETTING, 64)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_bank() -> str:
    """Return the path to a realistic bank dataset with about 1,200 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank(
        tmp_path_factory.mktemp("odd"), **EdgeCaseBankGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_bank(request: pytest.FixtureRequest) -> str:
    """Parametrize over all three datasets, using large-table code paths for the edge-case one."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_bank")


@pytest.fixture
def new_folder(tmp_path: Path) -> Callable[[], str]:
    """Return a factory for unique temporary directory paths."""
    counter = count()
    return lambda: str(tmp_path / f"folder-{next(counter)}")


@pytest.fixture
def make_bank(new_folder: Callable[[], str]) -> Callable[..., str]:
    """Return a factory that writes the given tables and returns their directory."""
    return lambda **tables: write_bank(Path(new_folder()), **tables)


@pytest.fixture
def for_each(subtests: pytest.Subtests) -> Callable[..., None]:
    """Run named checks concurrently as subtests, since small Spark jobs spend most time waiting."""

    def run_checks(**checks: Callable[[], None]) -> None:
        with ThreadPoolExecutor(6) as pool:
            futures = {name: pool.submit(check) for name, check in checks.items()}
            for name, future in futures.items():
                with subtests.test(name):
                    future.result()

    return run_checks
