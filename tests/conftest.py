import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import with_column_exprs
from halfspace.session import get_session
from tests.odd_export import write_edge_case_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "20",
        # A half-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export of the full sf0.01 dataset plus edge-case rows and return its path."""
    export_dir = tmp_path_factory.mktemp("export")
    write_edge_case_export(data_dir / "sf0.01", export_dir)
    return str(export_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins so small data shuffles as on a large cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def skewed(spark: SparkSession) -> DataFrame:
    """Return 2000 skewed rows: half share one hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 4 = 1 THEN id % 37 END"
    return with_column_exprs(
        spark.range(2000),
        key=key_expr,
        amount="pmod(hash(id), 9)",
        label="nullif(pmod(hash(id, 1), 3), 0)",
    )
