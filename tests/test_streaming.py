"""Streaming jobs converge to the batch result regardless of arrival order, batching or mid-batch failures."""

import itertools
import os
import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lesionlake.queries import streams
from lesionlake.queries.stream_jobs import STREAM_JOBS
from lesionlake.sources.buckets import PackedBucket
from lesionlake.sources.tables import stream_table
from lesionlake.streaming import files, metadata, runs
from lesionlake.streaming.job import StreamJob
from tests.compare import assert_same_rows, run_duckdb_query
from tests.samples import day, make_dataframe

# Each job's streaming source tables, and the reference SQL for its output once all input is processed.
CASES = {
    "land": (
        ["upload_files"],
        f"SELECT * EXCLUDE (content_sha256) FROM ({streams.LANDED_FILES_SQL})",
    ),
    "score": (["upload_files"], None),
    "clean": (["raw_metadata"], streams.CURRENT_METADATA_SQL),
    "match": (["raw_objects", "raw_metadata"], streams.MATCHED_IMAGES_SQL),
    "intake": (["raw_metadata"], streams.DAILY_INTAKE_SQL),
    "metrics": (["predictions"], streams.DAILY_METRICS_SQL),
    "stopping": (["epoch_log"], streams.STOP_SIGNALS_SQL),
    "registry": (["model_objects"], streams.RUN_REGISTRY_SQL),
}


def run_in_batches(spark, dataset_dir: str, job_name: str, work_dir) -> DataFrame:
    """Stream the shuffled source tables in two halves, restarting the job for each.

    The second batch is applied, fails before its checkpoint commit and is replayed.
    """
    for static_table in ("network_weights", "reviewed_images"):
        shutil.copy(f"{dataset_dir}/{static_table}.parquet", work_dir)

    def write_input_batch(batch_index: int) -> None:
        for source_name in CASES[job_name][0]:
            table = pq.read_table(f"{dataset_dir}/{source_name}.parquet")
            batch_path = work_dir / f"{source_name}.parquet" / f"{batch_index}.parquet"
            batch_path.parent.mkdir(exist_ok=True)
            pq.write_table(
                table.take(
                    np.random.default_rng(4).permutation(len(table))[batch_index::2]
                ),
                batch_path,
            )
            if batch_index:
                os.utime(batch_path, (1e9, 1e9))

    def create_job() -> StreamJob:
        return STREAM_JOBS[job_name](spark, str(work_dir), f"{work_dir}/out")

    write_input_batch(0)
    create_job().catch_up()
    write_input_batch(1)
    job = create_job()

    def apply_then_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise InterruptedError("stopped before the batch was marked as done")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        replace(job, apply=apply_then_fail).catch_up()
    return create_job().catch_up()


@pytest.fixture(scope="module")
def restarted(spark, awkward, tmp_path_factory, side_by_side):
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_job(name):
        return (
            run_in_batches(spark, awkward, name, work_dirs[name]),
            f"{work_dirs[name]}/out",
        )

    return side_by_side(test_a_restarted_job_neither_loses_nor_repeats_rows, run_job)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_a_restarted_job_neither_loses_nor_repeats_rows(
    spark, awkward, restarted, name
):
    (result_df, output_dir), sql = restarted[name].result(), CASES[name][1]
    expected = (
        run_duckdb_query(awkward, sql)
        if sql
        else streams.stream_score_images(spark, awkward)
    )
    assert_same_rows(result_df.drop("modified_at", "n_right", "total_loss"), expected)
    if name == "land":
        bucket = PackedBucket(spark, output_dir)
        expected_landed = run_duckdb_query(
            awkward,
            f"SELECT landing_key, content_sha256 FROM ({streams.LANDED_FILES_SQL})",
        )
        assert_same_rows(
            bucket.objects().selectExpr("object_key", "sha2(content, 256)"),
            expected_landed,
        )
        expected_unreadable = run_duckdb_query(
            awkward, "SELECT path FROM upload_files WHERE content IS NULL"
        )
        assert_same_rows(
            files.get_unreadable_files_table(bucket).read().select("path"),
            expected_unreadable,
        )


def test_late_superseding_row_with_null_diagnosis_retracts_record_and_label(
    spark, tmp_path
):
    work_dir = str(tmp_path)
    make_dataframe(
        spark, [("raw/img/a.png", day(0), b"")], "raw_objects"
    ).write.parquet(f"{work_dir}/raw_objects.parquet")
    for row_id, dx, expected_count, expected_status in [
        (9, "nevus", 1, "labelled"),
        (1, None, 0, "waiting"),
    ]:
        record_df = make_dataframe(
            spark, [(row_id, None, "a", dx, *[None] * 5, day(0))], "raw_metadata"
        )
        record_df.write.parquet(f"{work_dir}/raw_metadata.parquet", mode="append")
        objects_stream, metadata_stream = (
            stream_table(spark, work_dir, name)
            for name in ("raw_objects", "raw_metadata")
        )
        assert (
            metadata.maintain_clean_metadata(metadata_stream, f"{work_dir}/clean")
            .catch_up()
            .count()
            == expected_count
        )
        matches_df = metadata.match_images(
            objects_stream, metadata_stream, f"{work_dir}/match"
        ).catch_up()
        assert [row.status for row in matches_df.collect()] == [expected_status]


def test_epoch_log_correction_retracts_stop_signal_or_run(spark, tmp_path):
    log_ids = itertools.count()

    def append_and_get_signals(*log_entries: tuple):
        rows = [
            (next(log_ids), run_id, epoch, None, None, None, loss, None, None, day(0))
            for run_id, epoch, loss in log_entries
        ]
        make_dataframe(spark, rows, "epoch_log").write.parquet(
            f"{tmp_path}/epoch_log.parquet", mode="append"
        )
        job = runs.watch_early_stopping(
            stream_table(spark, str(tmp_path), "epoch_log"), f"{tmp_path}/out"
        )
        return job.catch_up().select("run_id", "stop_epoch", "best_epoch")

    plateau_entries = [("stalls", epoch, 1.0) for epoch in range(1, 7)]
    assert_same_rows(
        append_and_get_signals(*plateau_entries, ("vanishes", 1, 1.0)),
        [("stalls", 6, 1), ("vanishes", None, 1)],
    )
    assert_same_rows(
        append_and_get_signals(("stalls", 4, 0.5), ("vanishes", 1, None)),
        [("stalls", None, 4)],
    )


def test_state_store_defaults_to_rocksdb(spark, tiny, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    query = STREAM_JOBS["intake"](session, tiny, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
