"""Sort raw images into one folder per label, and purge the originals that have a verified copy."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lesionlake.functions import paths
from lesionlake.functions.expressions import named_columns
from lesionlake.jobs.upload import Transfer
from lesionlake.operators.manifest import (
    apply_name_reservations,
    plan_sort,
    count_by_status,
)
from lesionlake.operators.transfer import BucketLocation, copy_files, get_verified_moves
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.sources.buckets import Bucket, PackedBucket, WritableBucket
from lesionlake.sources.class_folders import Tree, filter_class_images
from lesionlake.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def verified_copies_table(destination: WritableBucket) -> KeyedTable:
    """Return the table of sorted images verified against their originals, which may since have been deleted."""
    return destination.ledger(
        "verified", "dest_key string, object_key string", "dest_key"
    )


def count_sorted_files(destination: Bucket) -> DataFrame:
    """Count the label-folder files available for training, as ``n_files`` per ``image_id`` and ``dx_label``."""
    images_df = filter_class_images(
        Tree(destination, paths.SORTED_IMAGES_PREFIX).current_keys(),
        paths.SORTED_IMAGES_PREFIX,
    )
    group_keys = named_columns(
        image_id=paths.image_id("path"), dx_label="try_cast(class_name AS BIGINT)"
    )
    return images_df.groupBy(*group_keys).agg(*named_columns(n_files="count(*)"))


def _transfer_areas(
    source: Bucket, destination: Bucket
) -> tuple[BucketLocation, BucketLocation]:
    return BucketLocation(source, paths.RAW_IMAGES_PREFIX), BucketLocation(
        destination, paths.SORTED_IMAGES_PREFIX
    )


def sort_images(
    source: Bucket,
    destination: WritableBucket,
    labels_df: DataFrame,
    mapping_df: DataFrame,
    only: str = "true",
) -> Transfer:
    """Copy each raw image, unchanged, to its label folder. A folder is created for every label in the mapping.

    Completed copies are skipped, so rerunning resumes an interrupted job. ``only`` is a SQL predicate
    on the listing that restricts this call to a subset of the files, such as older ones.
    """
    # Once an original is purged, its copy is the only one. A skipped duplicate with the same name must not replace it.
    plan_df = apply_name_reservations(
        plan_sort(source.listing(paths.RAW_IMAGES_PREFIX), labels_df),
        verified_copies_table(destination).read(),
    )
    copied_df = copy_files(
        plan_df.filter(only), "status = 'copied'", *_transfer_areas(source, destination)
    )
    files_df = copied_df.selectExpr(
        "* EXCEPT (status)", "IF(action <=> 'failed', 'failed', status) AS status"
    )
    folders_df = mapping_df.selectExpr(
        f"{paths.label_folder('dx_label')} AS object_key"
    )
    counts, _ = run_concurrently(
        source.spark,
        count_by_status(files_df).first,
        lambda: destination.make_folders(folders_df),
    )
    log.info("Image sort into %s: %s", destination.location, counts.asDict())
    return Transfer(files_df, counts)


def require_deletable(source: Bucket) -> None:
    if not isinstance(source, PackedBucket):
        raise ValueError(
            "Only a packed bucket is purged in place; expire loose files by their verified keys"
        )


def purge_originals(
    source: Bucket,
    destination: WritableBucket,
    transfer: Transfer,
    delete: bool = False,
) -> DataFrame:
    """Read back each copy, record the matches in ``verified_copies_table`` and optionally delete their originals.

    Returns the verified files with a ``deleted`` flag. A failed deletion is logged and leaves the
    originals for the next purge. An original is never deleted without a verified copy.

    Deletion only removes keys from a packed bucket and frees no storage, as the library never deletes stored
    files. ``PackedBucket.compact`` then leaves the older Parquet folders unreferenced, so the store can expire them.
    """
    if delete:
        require_deletable(source)
    matched_df = get_verified_moves(
        transfer.files.filter("status = 'copied'"),
        *_transfer_areas(source, destination),
    )
    verified_df = verified_copies_table(destination).upsert(matched_df)
    deleted = False
    if delete:
        try:
            source.remove(verified_df)
            deleted = True
        except (OSError, PySparkException, Py4JJavaError):
            log.exception("The originals could not be deleted and stay in place")
    n_verified = verified_df.count()
    message = "Purge: %d copies verified, %d originals taken out of the bucket, whose bytes stay until they expire"
    log.info(message, n_verified, n_verified if deleted else 0)
    return verified_df.selectExpr("*", f"{deleted} AS deleted")


def explain_retention(
    listing_df: DataFrame, transfer: Transfer, purged_df: DataFrame
) -> DataFrame:
    """Return a ``deleted`` flag and a ``reason`` for each object listed before a purge."""
    return (
        listing_df.join(
            transfer.files.select("object_key", "status"), "object_key", "left"
        )
        .join(purged_df.select("object_key", "deleted"), "object_key", "left")
        .selectExpr(
            "object_key",
            "coalesce(status, 'not_image') AS reason",
            "deleted IS TRUE AS deleted",
            "size_bytes",
        )
    )
