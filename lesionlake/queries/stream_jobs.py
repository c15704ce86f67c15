"""Factories for streaming jobs that read a dataset folder's tables and write to an output location."""

from pyspark.sql import SparkSession

from lesionlake.queries.inputs import N_CLASSES, load_saved_extractor, load_saved_head
from lesionlake.sources.buckets import PackedBucket
from lesionlake.sources.stored_rows import with_row_location
from lesionlake.sources.tables import read_table, stream_table
from lesionlake.streaming import files, metadata, runs
from lesionlake.streaming.job import StreamJob


def land(spark: SparkSession, folder: str, output: str) -> StreamJob:
    uploads = with_row_location(stream_table(spark, folder, "upload_files"))
    return files.land_files(uploads, PackedBucket(spark, output))


def score(spark: SparkSession, folder: str, output: str) -> StreamJob:
    network = load_saved_extractor(spark, folder), load_saved_head(spark, folder)
    return files.score_files(
        stream_table(spark, folder, "upload_files"), *network, output
    )


def clean(spark: SparkSession, folder: str, output: str) -> StreamJob:
    # Drop the long free-text notes because the state store retains a record for every image.
    return metadata.maintain_clean_metadata(
        stream_table(spark, folder, "raw_metadata").drop("notes", "recorded_at"), output
    )


def match(spark: SparkSession, folder: str, output: str) -> StreamJob:
    raw_objects, raw_metadata = (
        stream_table(spark, folder, name) for name in ("raw_objects", "raw_metadata")
    )
    return metadata.match_images(raw_objects, raw_metadata, output)


def intake(spark: SparkSession, folder: str, output: str) -> StreamJob:
    return metadata.count_daily_intake(
        stream_table(spark, folder, "raw_metadata"), output
    )


def metrics(spark: SparkSession, folder: str, output: str) -> StreamJob:
    predictions = stream_table(spark, folder, "predictions")
    ground_truth = read_table(spark, folder, "reviewed_images")
    return runs.track_daily_metrics(predictions, ground_truth, N_CLASSES, output)


def stopping(spark: SparkSession, folder: str, output: str) -> StreamJob:
    return runs.watch_early_stopping(stream_table(spark, folder, "epoch_log"), output)


def registry(spark: SparkSession, folder: str, output: str) -> StreamJob:
    return runs.register_runs(stream_table(spark, folder, "model_objects"), output)


STREAM_JOBS = {
    job.__name__: job
    for job in (land, score, clean, match, intake, metrics, stopping, registry)
}
