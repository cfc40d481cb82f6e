"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from assaylake.distributed.skew import ROWS_PER_TASK_SETTING
from assaylake.plans.catalog import get_all_jobs
from assaylake.session import create_session
from assaylake.sources.workspace import Workspace
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the synthetic edge-case tables, two files each, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        write_tables(data_dir, **{name: rows[::2]})
        write_tables(data_dir, **{name: rows[1::2]})
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure) -> None:
    """Lower the hot-key threshold to a few rows so that small inputs exercise the skew-handling code paths."""
    configure(ROWS_PER_TASK_SETTING, "12")


@pytest.fixture
def output(tmp_path) -> Path:
    """Return the output directory for jobs started by ``run``."""
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, output) -> Callable[..., list[tuple]]:
    """Append rows to the test's tables, run a job, and return its sorted rows with floats rounded to six decimals."""

    def run_job(name: str, **tables: list[dict]) -> list[tuple]:
        job = get_all_jobs()[name]
        options = {"output_dir": output} if "output_dir" in job.__annotations__ else {}
        rows = (
            job(spark, write_tables(tmp_path / "data", **tables), **options)
            .toArrow()
            .to_pylist()
        )
        rounded = [
            tuple(
                round(cell, 6) if isinstance(cell, float) else cell
                for cell in row.values()
            )
            for row in rows
        ]
        return sorted(rounded, key=repr)

    return run_job


@pytest.fixture
def table(spark, output) -> Callable[[str], DataFrame]:
    """Read a SQL table written by a job started with ``run``."""
    return lambda name: spark.table(Workspace(spark, output).table_name(name))
