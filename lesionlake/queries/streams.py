"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.plans.scratch import scratch_folder
from lesionlake.queries import stream_jobs
from lesionlake.queries.evaluation import LOSS_SQL, PAIRS_SQL
from lesionlake.queries.inputs import create_empty_bucket
from lesionlake.queries.landing import IMAGE_FILES_SQL, UPLOADS_SQL
from lesionlake.queries.metadata import KEPT_SQL
from lesionlake.queries.runs import EARLY_STOPPING_SQL, RUNS_SQL


def stream_ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploads into the landing zone, keeping the latest file per name, and return a manifest."""
    bucket = create_empty_bucket(spark)
    manifest = bucket.digests(
        stream_jobs.land(spark, folder, bucket.location).catch_up(),
        "dest_key",
        "content_sha256",
    )
    return manifest.selectExpr(
        "dest_key AS landing_key",
        "object_key AS source_path",
        "content_sha256",
        "n_sources",
    )


LANDED_FILES_SQL = f"""
SELECT landing_key, path AS source_path, sha256(content) AS content_sha256, count(*) OVER namesakes AS n_sources
FROM ({UPLOADS_SQL}) WHERE content IS NOT NULL WINDOW namesakes AS (PARTITION BY landing_key)
QUALIFY row_number() OVER (namesakes ORDER BY modified_at DESC, path) = 1"""


def stream_score_images(spark: SparkSession, folder: str) -> DataFrame:
    """Classify images with the saved network as they arrive in the upload folder."""
    return stream_jobs.score(
        spark, folder, scratch_folder(spark, "predictions")
    ).catch_up()


def stream_clean_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and validate the metadata stream, keeping one record per image."""
    return stream_jobs.clean(
        spark, folder, scratch_folder(spark, "metadata")
    ).catch_up()


CURRENT_METADATA_SQL = f"""
SELECT image_id, row_id, lesion_id, dx, coalesce(dx_type, 'unknown') AS dx_type, age,
       coalesce(sex, 'unknown') AS sex, coalesce(localization, 'unknown') AS localization
FROM ({KEPT_SQL})"""


def stream_match_images(spark: SparkSession, folder: str) -> DataFrame:
    """Label images by joining the file and metadata streams, marking unmatched files as ``waiting``."""
    return stream_jobs.match(spark, folder, scratch_folder(spark, "matches")).catch_up()


MATCHED_IMAGES_SQL = f"""
SELECT object_key, image_id, if(row_id IS NULL, 'waiting', 'labelled') AS status, row_id, dx
FROM ({IMAGE_FILES_SQL}) LEFT JOIN ({KEPT_SQL}) USING (image_id)"""


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming records and missing values per day."""
    return stream_jobs.intake(spark, folder, scratch_folder(spark, "intake")).catch_up()


DAILY_INTAKE_SQL = """
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS record_date, count(*) AS n_records,
       count(*) - count(nullif(image_id, '')) AS n_missing_id, count(*) - count(dx) AS n_missing_dx,
       count(dx) FILTER (image_id <> '') AS n_valid, count(*) - count(age) AS n_missing_age
FROM raw_metadata GROUP BY ALL"""


def stream_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Track each run's daily accuracy and log loss from the prediction stream."""
    return (
        stream_jobs.metrics(spark, folder, scratch_folder(spark, "metrics"))
        .catch_up()
        .drop("n_right", "total_loss")
    )


DAILY_METRICS_SQL = f"""
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n_samples,
       avg((prediction = label)::INT) AS accuracy, {LOSS_SQL} AS log_loss
FROM ({PAIRS_SQL}) GROUP BY ALL"""


def stream_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Track each run's early-stopping signal and best epoch from the epoch log stream."""
    return stream_jobs.stopping(
        spark, folder, scratch_folder(spark, "stops")
    ).catch_up()


STOP_SIGNALS_SQL = f"SELECT * EXCLUDE (epochs_saved) FROM ({EARLY_STOPPING_SQL})"


def stream_run_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Register runs as their reports arrive in the model store."""
    return stream_jobs.registry(
        spark, folder, scratch_folder(spark, "registry")
    ).catch_up()


RUN_REGISTRY_SQL = f"""
SELECT run_id, loadable AS ready, ready_at, if(loadable, accuracy, NULL) AS accuracy, summary IS NOT NULL AS has_summary
FROM ({RUNS_SQL})"""
