"""Tests that results are unaffected when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lesionlake.jobs.upload import upload
from lesionlake.plans.ordering import with_row_number
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.buckets import TableBucket
from tests.samples import read_bucket_files


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture(autouse=True)
def quiet_failures(spark):
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


def test_upload_writes_and_counts_each_file_exactly_once(spark, bucket):
    files_df = spark.range(0, 40, numPartitions=3).selectExpr(
        "concat('img/', id, '.png') AS path",
        "timestamp(NULL) AS modified_at",
        "binary(string(id)) AS content",
    )
    counts = upload(TableBucket(fail_first_attempt(files_df), "path"), bucket).counts
    assert (counts.n_done, counts.succeeded) == (40, True)
    assert bucket.keys("raw/img/").count() == 40
    assert read_bucket_files(bucket) == {
        f"raw/img/{i}.png": str(i).encode() for i in range(40)
    }


def test_metrics_and_row_numbers_count_each_row_exactly_once(spark):
    df = fail_first_attempt(spark.range(0, 2000, numPartitions=3))
    assert checkpoint_with_metrics(df, n_rows="count(*)")[1] == {"n_rows": 2000}
    assert (
        with_row_number(df, ["id"])
        .filter("place = id + 1 AND group_size = 2000")
        .count()
        == 2000
    )


def test_checkpoint_does_not_reread_source(spark, tmp_path):
    (tmp_path / "input.txt").write_text("before")
    checkpointed_df, _ = checkpoint_with_metrics(
        spark.read.text(str(tmp_path)), n_rows="count(*)"
    )
    (tmp_path / "input.txt").write_text("behind")
    assert [row.value for row in checkpointed_df.collect()] == ["before"]
    assert not checkpointed_df.is_cached
