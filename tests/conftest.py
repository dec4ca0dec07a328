import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartlake.registry import JOBS
from cartlake.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop starts a process for every file that it creates, checksum files included.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Fail any test that runs an implicit cross join caused by a missing join condition.
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the path to a realistic sample dataset with 500 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write a small edge-case dataset with nulls, ties, orphaned records, cycles and boundary values."""
    return write_shop(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write a dataset in which every table is empty."""
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the module's selected jobs, keyed by (shop, name).

    Jobs run concurrently ahead of their tests because a single job leaves most cores idle.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["shop"], case["name"]): pool.submit(
            lambda job, data_dir: job(spark, data_dir).toArrow(),
            JOBS[case["name"]],
            request.getfixturevalue(case["shop"]),
        )
        for case in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(set_conf: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones do."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def plan_of(
    capsys: pytest.CaptureFixture, set_conf: Callable[[str, str], None]
) -> Callable[[DataFrame], str]:
    """Return a function that renders a DataFrame's physical plan as untruncated text."""
    set_conf("spark.sql.maxMetadataStringLength", "10000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain
