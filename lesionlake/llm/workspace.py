"""Manage intermediate tables in the cluster's shared scratch folder and the Spark settings used to write them."""

import contextlib
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from lesionlake.plans.scratch import scratch_folder

Store = Callable[[DataFrame], DataFrame]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STORAGE_SETTINGS = {
    # A materialised result no longer needs its upstream shuffle files, so they can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_lock = threading.Lock()
_session_ref_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}


@contextlib.contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Apply ``STORAGE_SETTINGS`` to the session and restore the previous values when the last thread exits the context."""
    with _lock:
        if not _session_ref_counts[spark]:
            _saved_settings[spark] = {
                key: spark.conf.get(key) for key in STORAGE_SETTINGS
            }
            for key, value in STORAGE_SETTINGS.items():
                spark.conf.set(key, value)
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                for key, value in _saved_settings.pop(spark).items():
                    spark.conf.set(key, value)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame as Parquet in a temporary folder, which is deleted on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        with storing(spark):
            yield lambda df: _write(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def store_bucketed(df: DataFrame, join_key: str, purpose: str) -> DataFrame:
    """Write a table bucketed by ``join_key``, so a later join on that key shuffles only the other side."""
    spark = df.sparkSession
    table_name = f"{purpose}_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(key)) for key in limit_keys)
    with storing(spark):
        writer = df.write.bucketBy(n_buckets, join_key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=scratch_folder(spark, purpose),
            compression="zstd",
        )
    bucketed = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, so the catalog entry is no longer needed.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], folder: str
) -> DataFrame:
    """Run the stages in order, materialising each output and deleting it once the next stage's output is written."""
    spark = docs.sparkSession
    *intermediate_stages, (final_name, final_stage) = stages
    with contextlib.ExitStack() as input_stack:
        for name, stage in intermediate_stages:
            with contextlib.ExitStack() as output_stack:
                docs = output_stack.enter_context(workspace(spark, name))(
                    stage(spark, docs, folder)
                )
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        return _write(
            final_stage(spark, docs, folder), scratch_folder(spark, final_name)
        )
