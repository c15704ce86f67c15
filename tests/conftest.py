"""Shared fixtures, including the SparkSession and the test dataset directories."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lesionlake.session import build_session
from lesionlake.sources.buckets import PackedBucket
from lesionlake.sources.folder_bucket import FolderBucket
from tests import awkward_rows, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Use all cores and retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("lesionlake-tests", "local[*,2]", **conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    """Return the path to a copy of the tiny dataset with edge-case rows appended."""
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), base=tiny, **awkward_rows.TABLES
    )


@pytest.fixture(params=[FolderBucket, PackedBucket], ids=["loose", "packed"])
def bucket(request, spark, tmp_path):
    """Return an empty bucket, parametrised over both implementations."""
    return request.param(spark, str(tmp_path / "the bucket"))


@pytest.fixture(scope="module")
def side_by_side(request):
    """Return a function that runs a check concurrently for all selected cases of a parametrised test.

    Small Spark jobs spend most of their time waiting, so this saves minutes. The function returns the completed
    futures keyed by case ID.
    """

    def run_concurrently(test, check) -> dict[str, Future]:
        cases = [
            item.callspec for item in request.session.items if item.function is test
        ]
        with ThreadPoolExecutor(5) as pool:
            return {case.id: pool.submit(check, **case.params) for case in cases}

    return run_concurrently


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
