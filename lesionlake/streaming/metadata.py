"""Streaming jobs that clean and monitor the metadata feed and match it to images."""

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import named_columns, utc_date
from lesionlake.operators.cleaning import (
    HAS_ID,
    IS_COMPLETE,
    fill_unknown,
    deduplicate_by_order,
)
from lesionlake.operators.manifest import filter_raw_images
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint
from lesionlake.sources.keyed_table import KeyedTable
from lesionlake.streaming.job import (
    StreamJob,
    materialize_aggregate,
    filter_by_batch_keys,
)

_MATCHES_SCHEMA = (
    "object_key string, image_id string, status string, row_id bigint, dx string"
)


def maintain_clean_metadata(feed_df: DataFrame, location: str) -> StreamJob:
    """Keep the record with the lowest ``row_id`` per image, deleting the image if that record has no diagnosis.

    This includes late records. Age imputation and encoding are skipped, since both require the full table.
    """
    deduplicated_df = fill_unknown(deduplicate_by_order(feed_df.filter(HAS_ID)))
    return materialize_aggregate(
        deduplicated_df, location, "image_id", delete_where="dx IS NULL"
    )


def count_daily_intake(feed_df: DataFrame, location: str) -> StreamJob:
    """Count total records, valid records and missing values for each UTC date of ``recorded_at``."""
    counts_df = feed_df.groupBy(
        *named_columns(record_date=utc_date("recorded_at"))
    ).agg(
        *named_columns(
            n_records="count(*)",
            n_missing_id=f"count_if(NOT {HAS_ID})",
            n_missing_dx="count_if(dx IS NULL)",
            n_valid=f"count_if({IS_COMPLETE})",
            n_missing_age="count_if(age IS NULL)",
        )
    )
    return materialize_aggregate(counts_df, location, "record_date")


def match_images(objects_df: DataFrame, feed_df: DataFrame, location: str) -> StreamJob:
    """Join each raw image to its deduplicated record, marking it ``labelled`` or ``waiting`` for a diagnosis.

    A stream-stream join cannot retract a label when a higher-priority record arrives late. Both sides are
    therefore persisted, and each batch matches its new files and any files whose record it updated.
    """
    spark = feed_df.sparkSession
    deduplicated_df = deduplicate_by_order(
        feed_df.filter(HAS_ID).select("image_id", "row_id", "dx")
    )
    updates_df = deduplicated_df.unionByName(
        filter_raw_images(objects_df.select("object_key")), allowMissingColumns=True
    )
    state_table = KeyedTable(
        spark, f"{location}/arrivals", updates_df.schema, ["image_id", "object_key"]
    )
    matches_table = KeyedTable(spark, location, _MATCHES_SCHEMA, ["object_key"])

    def split_files_and_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        files_df = df.filter("object_key IS NOT NULL").select("object_key", "image_id")
        return files_df, df.filter("object_key IS NULL").drop("object_key")

    def match_batch(batch_df: DataFrame, _: int) -> None:
        new_files_df, updated_records_df = split_files_and_records(
            state_table.upsert(batch_df)
        )
        files_df, records_df = split_files_and_records(state_table.read())
        relabelled_df = lookup_join(files_df, updated_records_df, "image_id", "inner")
        remaining_files_df = checkpoint(
            lookup_join(new_files_df, updated_records_df, "image_id", "left_anti")
        )
        matched_df = relabelled_df.union(
            lookup_join(
                remaining_files_df,
                filter_by_batch_keys(records_df, remaining_files_df, "image_id"),
                "image_id",
            )
        )
        status_columns = named_columns(
            status="nvl2(dx, 'labelled', 'waiting')", row_id="nvl2(dx, row_id, NULL)"
        )
        matches_table.upsert(
            matched_df.select("object_key", "image_id", "dx", *status_columns)
        )

    return StreamJob(updates_df, matches_table, match_batch)
