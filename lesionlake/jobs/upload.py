"""Upload a source folder into a bucket's flat landing area."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from lesionlake.functions import paths
from lesionlake.functions.expressions import literal
from lesionlake.operators.manifest import plan_upload, count_by_status
from lesionlake.operators.transfer import BucketLocation, copy_files
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.sources.buckets import Bucket, WritableBucket
from lesionlake.sources.filesystem import is_inside
from lesionlake.sources.folder_bucket import open_bucket
from lesionlake.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

UPLOADER = "lesionlake"


class Transfer(NamedTuple):
    """The result of a transfer: the status of each file, and the totals from ``manifest.count_by_status``."""

    files: DataFrame
    counts: Row


def upload_tags_table(bucket: WritableBucket) -> KeyedTable:
    """Return the table that records each uploaded file's uploader, original filename and source path."""
    schema = "object_key string, uploaded_by string, original_filename string, source_path string"
    return bucket.ledger("tags", schema, "object_key")


def tag_copies(
    copied_df: DataFrame, destination: WritableBucket, uploader: str
) -> None:
    """Upsert the upload tags of files copied from ``object_key`` to ``dest_key``, skipping unchanged rows."""
    tags_table = upload_tags_table(destination)
    tags_df = copied_df.selectExpr(
        "dest_key AS object_key",
        f"{literal(uploader)} AS uploaded_by",
        f"{paths.file_name('object_key')} AS original_filename",
        "object_key AS source_path",
    )
    tags_table.upsert(tags_df.join(tags_table.read(), tags_df.columns, "left_anti"))


def upload(
    source: Bucket, destination: WritableBucket, uploader: str = UPLOADER
) -> Transfer:
    """Upload and tag the source files: add new keys, overwrite changed ones and leave the rest untouched.

    A file that cannot be read or written gets the status ``error`` and makes ``counts.succeeded`` false,
    but the others are still uploaded. The upload is idempotent.
    """
    plan_df = plan_upload(source.listing())
    copied_df = copy_files(
        plan_df,
        "status = 'uploaded'",
        BucketLocation(source),
        BucketLocation(destination, paths.RAW_PREFIX),
    )
    files_df = copied_df.selectExpr(
        "* EXCEPT (status)", "IF(action <=> 'failed', 'error', status) AS status"
    )
    counts, _ = run_concurrently(
        source.spark,
        count_by_status(files_df).first,
        lambda: tag_copies(
            files_df.filter("status = 'uploaded'"), destination, uploader
        ),
    )
    level = logging.INFO if counts.succeeded else logging.ERROR
    log.log(level, "Upload to %s: %s", destination.location, counts.asDict())
    return Transfer(files_df, counts)


def open_upload_buckets(
    spark: SparkSession, source: str, destination: str, packed: bool
) -> tuple[WritableBucket, ...]:
    """Open both buckets of an upload. Raises if the source is missing, is not a folder or contains the destination."""
    source_bucket = open_bucket(spark, source, must_exist=True)
    dest_bucket = open_bucket(spark, destination, packed=packed)
    if is_inside(dest_bucket.location, source_bucket.location):
        raise ValueError(
            f"The destination {destination} lies inside the source {source}"
        )
    return source_bucket, dest_bucket


def upload_folder(
    spark: SparkSession,
    source: str,
    destination: str,
    uploader: str = UPLOADER,
    packed: bool = False,
) -> Transfer:
    """Run ``upload`` given the source and destination paths."""
    return upload(*open_upload_buckets(spark, source, destination, packed), uploader)
