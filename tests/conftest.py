"""Shared fixtures: one local Spark session, the test-data folder and a topic builder."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from martflow.schemas import TOPIC_RECORD
from martflow.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="martflow-tests-")
    session = build_session("martflow-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


class TopicFolder:
    """A folder of landed topics built from hand-written records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, name: str, records: list[tuple[int, int, str, object]]) -> str:
        """``records`` are (partition, offset, arrival ISO time, value); dict values become JSON text."""
        rows = [(name, p, o, utc(ts), v if isinstance(v, str) or v is None else json.dumps(v))
                for p, o, ts, v in records]
        path = f"{self.root}/{name}.parquet"
        self.spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("overwrite").parquet(path)
        return path


@pytest.fixture
def topics(spark, tmp_path) -> TopicFolder:
    folder = TopicFolder(spark, str(tmp_path / "topics"))
    for name in ("app_log", "trade_binlog", "catalog_binlog"):
        folder.write(name, [])
    return folder
