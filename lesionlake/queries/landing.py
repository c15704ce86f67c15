"""Queries on the upload folder and the landing bucket: listing, uploading, sorting and purging files."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions import paths
from lesionlake.jobs import sorting
from lesionlake.jobs.upload import upload
from lesionlake.operators import manifest
from lesionlake.operators.cleaning import get_valid_records
from lesionlake.operators.encoding import with_labels
from lesionlake.operators.profiling import lower_median
from lesionlake.operators.transfer import IS_WRITTEN
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.queries.inputs import (
    create_empty_bucket,
    feed,
    raw_bucket,
    create_scratch_copy,
    upload_source,
)
from lesionlake.queries.metadata import CLEAN_METADATA_SQL, KEPT_SQL

REBASED_PREFIX = "data/"
IS_FIRST_HALF = "modified_at < TIMESTAMP '2025-07-01 00:00:00Z'"

MANIFEST_SQL = r"""
SELECT *, string_split(object_key, '/')[-1] AS file_name, octet_length(content) AS size_bytes,
       CASE WHEN file_name = '' THEN 'folder'
            WHEN regexp_full_match(object_key, '(?s)raw/img/.*\.(?i:jpg|jpeg|png|bmp)') THEN 'image'
            ELSE 'other' END AS kind,
       CASE WHEN kind = 'image' THEN split_part(file_name, '.', 1) END AS image_id
FROM raw_objects WHERE starts_with(object_key, 'raw/')"""
IMAGE_FILES_SQL = f"FROM ({MANIFEST_SQL}) WHERE kind = 'image'"
UPLOADS_SQL = """
SELECT *, CASE WHEN content IS NULL THEN 'error'
               WHEN path = min(path) FILTER (content IS NOT NULL) OVER (PARTITION BY landing_key) THEN 'uploaded'
               ELSE 'collision' END AS status
FROM (SELECT *, octet_length(content) AS size_bytes, string_split(path, '/')[-1] AS original_filename,
             if(split_part(path, '/', 1) = 'img', 'raw/img/', 'raw/') || original_filename AS landing_key
      FROM upload_files WHERE NOT ends_with(path, '/'))"""
SORTED_SQL = f"""
SELECT *, CASE WHEN dx_label IS NULL THEN 'unlabelled' WHEN content IS NULL THEN 'failed'
               WHEN object_key = min(object_key) FILTER (content IS NOT NULL) OVER (PARTITION BY dest_key)
               THEN 'copied' ELSE 'collision' END AS status
FROM (SELECT f.*, dx_label::BIGINT AS dx_label, 'cleaned/img/' || dx_label::BIGINT || '/' || file_name AS dest_key
      FROM ({IMAGE_FILES_SQL}) f LEFT JOIN ({CLEAN_METADATA_SQL}) USING (image_id))"""


def _fit_labels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return with_labels(get_valid_records(feed(spark, folder)))


def scan_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List all objects under ``raw/`` recursively, identifying image files and their IDs."""
    return manifest.describe_files(raw_bucket(spark, folder).listing(paths.RAW_PREFIX))


FILE_MANIFEST_SQL = (
    f"SELECT object_key, file_name, kind, image_id, size_bytes FROM ({MANIFEST_SQL})"
)


def rebase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the move of all files from ``raw/`` to ``data/`` and flag target path collisions."""
    return manifest.plan_rebase(
        raw_bucket(spark, folder).listing(), paths.RAW_PREFIX, REBASED_PREFIX
    )


REBASE_PATHS_SQL = r"""
SELECT *, count(*) OVER (PARTITION BY target_path) AS n_sources
FROM (SELECT object_key, 'data/' || replace(object_key[5:], '\', '/') AS target_path
      FROM raw_objects WHERE starts_with(object_key, 'raw/') AND NOT ends_with(object_key, '/'))"""


def ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Upload the source folder to an empty bucket and return each file's status."""
    return upload(
        upload_source(spark, folder), create_empty_bucket(spark)
    ).files.selectExpr(
        "object_key AS path",
        f"{paths.file_name('object_key')} AS original_filename",
        "dest_key AS landing_key",
        "status",
        "size_bytes",
    )


INGEST_LANDING_SQL = f"SELECT path, original_filename, landing_key, status, size_bytes FROM ({UPLOADS_SQL})"


def sync_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Upload the source folder to a copy of the landing bucket and return each object's final state."""
    bucket = create_scratch_copy(spark, folder)
    uploaded_files = upload(upload_source(spark, folder), bucket).files.filter(
        "status = 'uploaded'"
    )
    actions = uploaded_files.selectExpr(
        "dest_key AS object_key", "action", "object_key AS source_path"
    )
    stored_objects = bucket.objects().selectExpr(
        "object_key", "size_bytes", "sha2(content, 256) AS content_sha256"
    )
    return stored_objects.join(actions, "object_key", "left").selectExpr(
        "object_key",
        "coalesce(action, 'kept') AS action",
        "source_path",
        "size_bytes",
        "content_sha256",
    )


SYNC_LANDING_SQL = f"""
SELECT coalesce(object_key, landing_key) AS object_key,
       CASE WHEN path IS NULL THEN 'kept' WHEN o.object_key IS NULL THEN 'added'
            WHEN o.content = u.content THEN 'unchanged' ELSE 'replaced' END AS action,
       path AS source_path, octet_length(coalesce(u.content, o.content)) AS size_bytes,
       sha256(coalesce(u.content, o.content)) AS content_sha256
FROM raw_objects o FULL JOIN (FROM ({UPLOADS_SQL}) WHERE status = 'uploaded') u ON object_key = landing_key"""


def sort_images_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw images into one folder per label and return each file's status."""
    sort_result = sorting.sort_images(
        raw_bucket(spark, folder),
        create_empty_bucket(spark),
        *_fit_labels(spark, folder),
    )
    return sort_result.files.selectExpr(
        "object_key", "image_id", "dx_label", "dest_key", "status"
    )


SORT_IMAGES_BY_LABEL_SQL = (
    f"SELECT object_key, image_id, dx_label, dest_key, status FROM ({SORTED_SQL})"
)


def resume_image_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Sort files modified before July 2025, resume with all files, and report which attempt wrote each copy."""
    source = raw_bucket(spark, folder)
    destination = create_empty_bucket(spark)
    labels = _fit_labels(spark, folder)
    partial_run = sorting.sort_images(source, destination, *labels, only=IS_FIRST_HALF)
    resumed_run = sorting.sort_images(source, destination, *labels)
    partial_writes, resumed_writes = (
        sort_result.files.filter(IS_WRITTEN).selectExpr(
            "dest_key", "object_key", f"{attempt} AS attempt"
        )
        for attempt, sort_result in enumerate([partial_run, resumed_run], 1)
    )
    return destination.digests(
        partial_writes.union(resumed_writes),
        "dest_key",
        "content_sha256",
        paths.SORTED_IMAGES_PREFIX,
        reread=True,
    )


RESUME_IMAGE_SORT_SQL = f"""
SELECT dest_key, object_key, if(epoch_us(modified_at) < epoch_us(TIMESTAMP '2025-07-01'), 1, 2) AS attempt,
       sha256(content) AS content_sha256
FROM ({SORTED_SQL}) WHERE status = 'copied'"""


def purge_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Sort images in a copy of the bucket, delete the verified originals, and report why other objects are retained."""
    bucket, labels = run_concurrently(
        spark,
        lambda: create_scratch_copy(spark, folder),
        lambda: _fit_labels(spark, folder),
    )
    initial_listing = bucket.listing(paths.RAW_PREFIX)
    destination = create_empty_bucket(spark)
    sort_result = sorting.sort_images(bucket, destination, *labels)
    return sorting.explain_retention(
        initial_listing,
        sort_result,
        sorting.purge_originals(bucket, destination, sort_result, delete=True),
    )


PURGE_RAW_SQL = f"""
SELECT object_key, coalesce(status, 'not_image') AS reason, reason = 'copied' AS deleted, m.size_bytes
FROM ({MANIFEST_SQL}) m LEFT JOIN ({SORTED_SQL}) USING (object_key)"""


def transfer_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the upload and image sort jobs and count their transferred, skipped and failed files."""
    # An image's status does not depend on its label's value, so use a placeholder instead of fitting labels.
    labels = get_valid_records(feed(spark, folder)).selectExpr(
        "image_id", "0 AS dx_label"
    )
    upload_counts, sort_counts = run_concurrently(
        spark,
        lambda: manifest.count_by_status(
            manifest.plan_upload(upload_source(spark, folder).listing())
        ),
        lambda: manifest.count_by_status(
            manifest.plan_sort(raw_bucket(spark, folder).listing(), labels)
        ),
    )
    return upload_counts.selectExpr("'upload' AS job", "*").union(
        sort_counts.selectExpr("'sort' AS job", "*")
    )


TRANSFER_TALLY_SQL = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, count(*) FILTER (status = '{success_status}') AS n_done,
               count(*) FILTER (status = '{failure_status}') AS n_failed,
               count(*) FILTER (status = 'unlabelled') AS n_unlabelled,
               count(*) FILTER (status = 'collision') AS n_collisions, n_unlabelled + n_failed AS n_skipped,
               coalesce(sum(size_bytes) FILTER (status = '{success_status}'), 0)::BIGINT AS bytes_done, n_failed = 0 AS succeeded
        FROM ({subquery})"""
    for job, success_status, failure_status, subquery in [
        ("upload", "uploaded", "error", UPLOADS_SQL),
        ("sort", "copied", "failed", SORTED_SQL),
    ]
)


def reconcile_images_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find image files without a label and labelled records without a file."""
    return manifest.reconcile(raw_bucket(spark, folder).listing(), feed(spark, folder))


RECONCILE_IMAGES_LABELS_SQL = f"""
SELECT image_id,
       CASE WHEN n IS NULL THEN 'no_file' WHEN image_id IN (SELECT image_id FROM raw_metadata) THEN 'dropped_metadata'
            ELSE 'no_metadata' END AS problem,
       coalesce(n, 0) AS n_files, first_key, dx
FROM (SELECT image_id, count(*) AS n, min(object_key) AS first_key FROM ({IMAGE_FILES_SQL}) GROUP BY image_id)
FULL JOIN ({KEPT_SQL}) USING (image_id) WHERE n IS NULL OR dx IS NULL"""


def usable_images_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled image count, train/validation split sizes and mean patient age per diagnosis."""
    records, _ = with_labels(
        get_valid_records(feed(spark, folder), ["image_id", "dx", "age"])
    )
    return manifest.images_per_diagnosis(
        raw_bucket(spark, folder).keys(), records, lower_median(records, "age")
    )


USABLE_IMAGES_BY_DIAGNOSIS_SQL = f"""
SELECT dx, dx_label::BIGINT AS dx_label, count(*) AS n_images, count(*) - count(*) // 5 AS n_training,
       count(*) // 5 AS n_validation, avg(age) FILTER (NOT isnan(age)) AS mean_age
FROM ({IMAGE_FILES_SQL}) JOIN ({CLEAN_METADATA_SQL}) USING (image_id) GROUP BY dx, dx_label"""
