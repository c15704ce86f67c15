"""Reconcile the label folders from a previous cleaning run with the current labels.

The originals may already be purged, so a relabelled image is copied from its old folder. No files are deleted.
Stale copies are marked as outdated and skipped during training.
"""

import logging

from pyspark.sql import DataFrame

from lesionlake.functions import paths
from lesionlake.functions.expressions import named_columns
from lesionlake.operators.transfer import BucketLocation, copy_files
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.buckets import WritableBucket, require_no_failure
from lesionlake.sources.class_folders import filter_class_images, outdated_keys

log = logging.getLogger(__name__)

_ENTRY = f"{paths.strip_prefix('object_key', paths.SORTED_IMAGES_PREFIX)} AS entry"


def list_existing_images(destination: WritableBucket) -> DataFrame | None:
    """List each ``file_name`` in the label folders with the ``object_key`` of its current copy.

    Falls back to the latest copy if all are outdated. Returns ``None`` if there are no label folders yet.
    """
    if destination.keys(paths.SORTED_IMAGES_PREFIX).isEmpty():
        return None
    outdated_df = (
        outdated_keys(destination, paths.SORTED_IMAGES_PREFIX)
        .read()
        .selectExpr("entry", "true AS outdated")
    )
    listing_df = (
        destination.listing(paths.SORTED_IMAGES_PREFIX)
        .selectExpr("*", _ENTRY)
        .join(outdated_df, "entry", "left")
    )
    agg_exprs = named_columns(
        object_key="max_by(path, struct(outdated IS NULL, modified_at, path))"
    )
    return (
        filter_class_images(listing_df, paths.SORTED_IMAGES_PREFIX)
        .groupBy("file_name")
        .agg(*agg_exprs)
    )


def relabel(
    existing_df: DataFrame,
    copied_df: DataFrame,
    labels: DataFrame,
    mapping: DataFrame,
    destination: WritableBucket,
) -> None:
    """Copy images from ``list_existing_images`` to their new folders, skipping those just sorted (``copied_df``).

    Outdated keys are derived from the folder contents alone and committed last, so an interrupted run can be
    retried, and a withdrawn image is included again as soon as it has a diagnosis.
    """
    copied_keys_df = copied_df.select(
        "dest_key", *named_columns(file_name=paths.file_name("dest_key"))
    )
    remaining_df = existing_df.join(copied_keys_df, "file_name", "left_anti").select(
        "*", *named_columns(image_id=paths.image_id("file_name"))
    )
    plan_df = lookup_join(
        remaining_df, labels.select("image_id", "dx_label"), "image_id"
    ).select(
        "object_key",
        *named_columns(dest_key=paths.sorted_image_key("object_key", "dx_label")),
    )
    label_folders = BucketLocation(destination, paths.SORTED_IMAGES_PREFIX)
    results_df, counts = checkpoint_with_metrics(
        copy_files(plan_df, "dest_key != object_key", label_folders, label_folders),
        relabelled="count(action)",
        withdrawn="count_if(dest_key IS NULL)",
    )
    require_no_failure(results_df.filter("error IS NOT NULL"))

    current_keys_df = (
        copied_keys_df.select("dest_key")
        .union(results_df.select("dest_key"))
        .toDF("object_key")
    )
    current_keys_df = current_keys_df.union(
        mapping.selectExpr(paths.label_folder("dx_label"))
    )
    stale_keys_df = destination.keys(paths.SORTED_IMAGES_PREFIX).join(
        current_keys_df, "object_key", "left_anti"
    )
    stale_entries_df = stale_keys_df.selectExpr(_ENTRY, "true AS due")
    ledger = outdated_keys(destination, paths.SORTED_IMAGES_PREFIX)
    joined_df = stale_entries_df.join(
        ledger.read().selectExpr("entry", "true AS recorded"), "entry", "full"
    )
    changes_df = joined_df.filter("due IS NULL OR recorded IS NULL")
    ledger.upsert(changes_df, delete_where="due IS NULL", new_where="recorded IS NULL")
    log.info("Earlier images in %s: %s", destination.location, counts)
