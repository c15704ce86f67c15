"""Ingest and classify files as they arrive. Input rows have ``path`` (unique), ``modified_at`` and ``content``."""

import logging

from pyspark.sql import DataFrame

from lesionlake.functions import paths
from lesionlake.functions.expressions import named_columns
from lesionlake.imaging.extractors import Extractor
from lesionlake.imaging.features import classify_files
from lesionlake.jobs.upload import UPLOADER, tag_copies
from lesionlake.learning.classifier import Classifier
from lesionlake.operators.transfer import BucketLocation, copy_files
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.plans.tasks import repartition_if_small
from lesionlake.sources.buckets import (
    Bucket,
    TableBucket,
    WritableBucket,
    require_no_failure,
)
from lesionlake.sources.keyed_table import KeyedTable
from lesionlake.streaming.job import (
    StreamJob,
    is_batch_applied,
    merge_with_stored,
    filter_by_batch_keys,
)

log = logging.getLogger(__name__)

_LANDED_SCHEMA = (
    "dest_key string, object_key string, modified_at timestamp, n_sources bigint"
)
_LATEST_FILE_AGGREGATES = {
    "object_key": "min_by(object_key, struct(-unix_micros(modified_at), object_key))",
    "modified_at": "max(modified_at)",
    "n_sources": "sum(n_sources)",
}


def get_unreadable_files_table(destination: WritableBucket) -> KeyedTable:
    """Return the table of files that were not ingested because their content was unreadable."""
    return destination.ledger(
        "unreadable", "path string, modified_at timestamp", "path"
    )


def _get_landed_table(destination: WritableBucket) -> KeyedTable:
    return destination.ledger("landed", _LANDED_SCHEMA, "dest_key")


def _select_candidates(listing_df: DataFrame, destination: WritableBucket) -> DataFrame:
    """Return a listing's readable files as ``_LANDED_SCHEMA`` rows, and report the unreadable ones."""
    listing_df, metrics = checkpoint_with_metrics(
        listing_df, n_unreadable="count_if(size_bytes IS NULL)"
    )
    if metrics["n_unreadable"]:
        unreadable_table = get_unreadable_files_table(destination)
        unreadable_table.upsert(
            listing_df.filter("size_bytes IS NULL").withColumnRenamed(
                "object_key", "path"
            )
        )
        log.warning(
            "Unreadable files: %d, listed in %s",
            metrics["n_unreadable"],
            unreadable_table.location,
        )
    return listing_df.filter("size_bytes IS NOT NULL").selectExpr(
        f"{paths.landing_key('object_key')} AS dest_key",
        "object_key",
        "modified_at",
        "1L AS n_sources",
    )


def _land_latest_files(
    latest_df: DataFrame,
    candidates_df: DataFrame,
    source: Bucket,
    destination: WritableBucket,
    uploader: str,
) -> None:
    to_copy_df = latest_df.join(
        candidates_df, ["object_key", "modified_at"], "left_semi"
    )
    copy_results_df = copy_files(
        to_copy_df,
        "true",
        BucketLocation(source),
        BucketLocation(destination, paths.RAW_PREFIX),
    )
    require_no_failure(copy_results_df.filter("error IS NOT NULL"))
    tag_copies(copy_results_df, destination, uploader)


def land_files(
    files_df: DataFrame, destination: WritableBucket, uploader: str = UPLOADER
) -> StreamJob:
    """Keep the latest file for each name in the landing area, regardless of arrival order.

    The job's table records the selected ``object_key`` and the number of readable sources for each ``dest_key``.
    File content is written directly to the bucket and is never held in streaming state.
    """
    landed_table = _get_landed_table(destination)

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(landed_table, batch_id):
            return
        source = TableBucket(batch_df, "path")
        candidates_df = _select_candidates(source.listing(), destination)
        latest_df = checkpoint(
            merge_with_stored(candidates_df, landed_table, **_LATEST_FILE_AGGREGATES)
        )
        _land_latest_files(latest_df, candidates_df, source, destination, uploader)
        # This commit marks the batch as applied. A replay before it repeats the same copies.
        landed_table.upsert(latest_df, batch_id=batch_id)

    return StreamJob(
        files_df.filter(f"NOT {paths.is_folder('path')}"), landed_table, land_batch
    )


def land_new_files(
    source: Bucket, destination: WritableBucket, uploader: str = UPLOADER
) -> None:
    """Ingest files added or modified since the last call, using the same rules as ``land_files``.

    Spark's file source skips empty and hidden files, so changes are detected by comparing the listing with a
    ledger. The ledger is updated last, so an interrupted call is safe to retry. Every call retries unreadable files.
    """
    seen_table = destination.ledger("seen", _LANDED_SCHEMA, "object_key")
    files_df = source.listing().filter(f"NOT {paths.is_folder('object_key')}")
    candidates_df = _select_candidates(
        files_df.join(seen_table.read(), ["object_key", "modified_at"], "left_anti"),
        destination,
    )
    if candidates_df.isEmpty():
        return
    conflicting_df = filter_by_batch_keys(
        seen_table.read(), candidates_df, "dest_key"
    ).join(candidates_df, "object_key", "left_anti")
    latest_df = checkpoint(
        candidates_df.unionByName(conflicting_df)
        .groupBy("dest_key")
        .agg(*named_columns(**_LATEST_FILE_AGGREGATES))
    )
    _land_latest_files(latest_df, candidates_df, source, destination, uploader)
    _get_landed_table(destination).upsert(latest_df)
    seen_table.upsert(candidates_df)


def watch_folder(
    source: Bucket, destination: WritableBucket, uploader: str = UPLOADER
) -> StreamJob:
    """Call ``land_new_files`` on every trigger. The rate stream is used only to drive polling."""
    trigger_df = (
        source.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return StreamJob(
        trigger_df,
        _get_landed_table(destination),
        lambda *_: land_new_files(source, destination, uploader),
    )


def score_files(
    files_df: DataFrame, extractor: Extractor, classifier: Classifier, location: str
) -> StreamJob:
    """Append a prediction to a table for each new image under ``img/``. Bad files are marked ``invalid``."""
    classifier.require_inputs(extractor.n_features)
    schema = f"path string, status string, prediction {classifier.class_type}, confidence double"
    table = KeyedTable(files_df.sparkSession, location, schema, ["path"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            predictions_df = classify_files(
                repartition_if_small(batch_df, "path"), extractor, classifier
            )
            table.upsert(predictions_df, new_where="true", batch_id=batch_id)

    return StreamJob(
        files_df.filter(paths.is_image("path", "img/")).select("path", "content"),
        table,
        score_batch,
    )
