"""Clean the CSV exports and images in a landing zone, producing a table, a label mapping and label folders."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.expressions import quoted
from lesionlake.jobs.relabelling import list_existing_images, relabel
from lesionlake.jobs.sorting import purge_originals, require_deletable, sort_images
from lesionlake.jobs.upload import Transfer
from lesionlake.operators.cleaning import (
    IS_COMPLETE,
    drop_incomplete,
    deduplicate_by_order,
    deduplicate_by_completeness,
    deduplicate_by_values,
    classify_upserts,
)
from lesionlake.operators.encoding import CODE_COLUMNS, MetadataEncoder, label_mapping
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.sources.buckets import Bucket, WritableBucket
from lesionlake.sources.csv_exports import EXPORT_COLUMNS, read_exports
from lesionlake.sources.csv_folder import (
    read_csv,
    validate_no_overlap,
    with_header_names,
    write_csv,
)
from lesionlake.sources.filesystem import list_child_names
from lesionlake.sources.folder_bucket import open_bucket
from lesionlake.sources.keyed_table import KeyedTable
from lesionlake.sources.mixed_sheets import (
    REQUIRED_COLUMNS,
    union_sheets,
    find_invalid_sheets,
)
from lesionlake.sources.tables import write_error_report

log = logging.getLogger(__name__)

# These outputs are siblings of cleaned/img/, which holds the label folders, so writing one never affects another.
TABLE = "cleaned/table/"
SINGLE_FILE_PREFIX = "cleaned/single/"
LABEL_MAPPING_PREFIX = "cleaned/label_mapping/"


@dataclass(frozen=True)
class DeduplicatedRecords:
    """One record per image ID, with its record count before deduplication in ``_n_records``.

    ``columns`` lists the columns to include in the cleaned table; ``headings`` optionally maps them to header names.
    """

    records: DataFrame
    columns: Sequence[str]
    headings: Mapping[str, str] = field(default_factory=dict)


class CleanedTable(NamedTuple):
    """The imputed and encoded ``rows``, their column names (``header``) and the label ``mapping``."""

    rows: DataFrame
    header: Sequence[str]
    mapping: DataFrame
    n_records_before: int
    n_records_after: int


class Cleaning(NamedTuple):
    """Result of a cleaning run. ``verified`` lists the originals with a verified copy, if verification ran."""

    table: CleanedTable
    sort: Transfer
    verified: DataFrame | None


def load_records(
    source: Bucket, report_folder: str, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Load the records from a bucket's CSV exports, reporting each rejected file with the reason."""
    exports = read_exports(source)
    write_error_report(exports.rejected(columns), report_folder, "Rejected CSV files")
    return exports.records(columns)


def export_table(
    df: DataFrame, folder: str, single_file_folder: str | None = None
) -> None:
    """Overwrite ``folder`` with CSV part files and, if given, ``single_file_folder`` with a single CSV file."""
    write_tasks = [lambda: write_csv(df, folder)]
    if single_file_folder is not None:
        validate_no_overlap(df.sparkSession, folder, single_file_folder)
        write_tasks.append(lambda: write_csv(df, single_file_folder, single_file=True))
    run_concurrently(df.sparkSession, *write_tasks)


def export_label_mapping(mapping_df: DataFrame, folder: str) -> None:
    """Overwrite a folder with a single CSV file of ``dx_name`` and ``dx_label``, sorted by label."""
    write_csv(
        mapping_df.coalesce(1).sortWithinPartitions("dx_label"),
        folder,
        single_file=True,
    )


def read_label_mapping(bucket: WritableBucket) -> DataFrame:
    return read_csv(
        bucket.spark,
        f"{bucket.location}/{LABEL_MAPPING_PREFIX}",
        "dx_name string, dx_label bigint",
    )


def deduplicate_exports(
    source: Bucket, report_folder: str, columns: Sequence[str] | None = EXPORT_COLUMNS
) -> DeduplicatedRecords:
    """Deduplicate the exports whose header matches ``columns``, keeping the record that sorts first for each image.

    If ``columns`` is ``None``, read every sheet with the required columns and keep each image's most complete record.
    """
    if columns is None:
        exports = read_exports(source)
        write_error_report(
            find_invalid_sheets(exports), report_folder, "Rejected CSV files"
        )
        sheets = union_sheets(exports)
        extra_columns = {
            column: name
            for column, name in sheets.headings.items()
            if name not in CODE_COLUMNS.values()
        }
        return DeduplicatedRecords(
            deduplicate_by_completeness(sheets.records, _n_records="count(*)"),
            [*REQUIRED_COLUMNS, *extra_columns],
            extra_columns,
        )
    if missing := set(REQUIRED_COLUMNS).difference(columns):
        raise ValueError(f"Cleaning also needs the columns {sorted(missing)}")
    records_df = load_records(source, report_folder, columns).drop("object_key")
    return DeduplicatedRecords(
        deduplicate_by_values(records_df, _n_records="count(*)"), columns
    )


def deduplicate_feed(feed_df: DataFrame, latest: bool = True) -> DeduplicatedRecords:
    """Keep each image's latest record, which may correct or withdraw a diagnosis, or its first if not ``latest``."""
    records_df = feed_df.select("row_id", *EXPORT_COLUMNS)
    return DeduplicatedRecords(
        deduplicate_by_order(
            records_df, "~row_id" if latest else "row_id", _n_records="count(*)"
        ),
        EXPORT_COLUMNS,
    )


def build_cleaned_table(
    winners: DeduplicatedRecords, destination: WritableBucket, keep_labels: bool = False
) -> CleanedTable:
    """Drop incomplete records, then impute and encode. Raises if empty input would overwrite existing output."""
    records_df, counts = checkpoint_with_metrics(
        winners.records,
        before="coalesce(sum(_n_records), 0)",
        after=f"count_if({IS_COMPLETE})",
    )
    output_exists = bool(
        list_child_names(f"{destination.location}/{LABEL_MAPPING_PREFIX}")
    )
    if (
        output_exists
        and not counts["before"]
        and not read_label_mapping(destination).isEmpty()
    ):
        raise ValueError(
            f"No record could be read, so the output in {destination.location} is left as it is"
        )
    complete_df = drop_incomplete(records_df).selectExpr(*map(quoted, winners.columns))
    encoder = MetadataEncoder.fit(complete_df)
    if output_exists and keep_labels:
        encoder = encoder.keeping_labels(read_label_mapping(destination))
    encoded_df = checkpoint(encoder.transform(complete_df))
    for stage, df in (("before", complete_df), ("after", encoded_df)):
        schema = ", ".join(
            f"{winners.headings.get(name, name)} {dtype}" for name, dtype in df.dtypes
        )
        log.info("Records %s cleaning: %d of %s", stage, counts[stage], schema)
    header = [winners.headings.get(name, name) for name in encoded_df.columns]
    return CleanedTable(
        encoded_df,
        header,
        label_mapping(encoder.codes),
        counts["before"],
        counts["after"],
    )


def write_cleaned_table(
    table: CleanedTable, destination: WritableBucket, single_file: bool = True
) -> None:
    """Write the table and its label mapping under ``cleaned/``."""
    root = destination.location
    output_df = with_header_names(table.rows, table.header)
    run_concurrently(
        destination.spark,
        lambda: export_table(
            output_df,
            f"{root}/{TABLE}",
            f"{root}/{SINGLE_FILE_PREFIX}" if single_file else None,
        ),
        lambda: export_label_mapping(table.mapping, f"{root}/{LABEL_MAPPING_PREFIX}"),
    )


def clean(
    source: Bucket,
    destination: WritableBucket,
    columns: Sequence[str] | None = EXPORT_COLUMNS,
    winners: DeduplicatedRecords | None = None,
    single_file: bool = True,
    keep_labels: bool = False,
    verify: bool = False,
    purge: bool = False,
) -> Cleaning:
    """Clean the metadata, write it under ``cleaned/`` and sort the images under ``raw/`` into label folders.

    Metadata comes from ``winners`` if given, otherwise from ``deduplicate_exports`` with ``columns``. Images from
    a previous run are relabelled, and those that no longer have a label are excluded from training. With
    ``keep_labels``, diagnoses in the existing label mapping keep their numeric labels, and therefore their folders.
    Finally, ``verify`` records the copies that match their original, and ``purge`` also deletes those
    originals. The exports are retained, so a run interrupted at any point can be retried with the same outputs.
    """
    if purge:
        require_deletable(source)
    winners = winners or deduplicate_exports(
        source, destination.report_folder("rejected_exports"), columns
    )
    table = build_cleaned_table(winners, destination, keep_labels)
    existing_df = list_existing_images(destination)
    transfer, _ = run_concurrently(
        source.spark,
        lambda: sort_images(source, destination, table.rows, table.mapping),
        lambda: write_cleaned_table(table, destination, single_file),
    )
    if existing_df is not None:
        relabel(
            existing_df,
            transfer.files.filter("status = 'copied'"),
            table.rows,
            table.mapping,
            destination,
        )
    verified_df = (
        purge_originals(source, destination, transfer, delete=purge)
        if verify or purge
        else None
    )
    return Cleaning(table, transfer, verified_df)


def clean_bucket(
    spark: SparkSession, source: str, destination: str, packed: bool = False, **options
) -> Cleaning:
    """Run ``clean`` on the given source and destination locations, which may be the same."""
    return clean(
        open_bucket(spark, source, must_exist=True),
        open_bucket(spark, destination, packed=packed),
        **options,
    )


def metadata_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the stored table of unimputed metadata, keyed by image ID."""
    schema = ", ".join(
        f"{name} {'double' if name == 'age' else 'string'}" for name in EXPORT_COLUMNS
    )
    return KeyedTable(spark, location, schema, ["image_id"])


def upsert_exports(source: Bucket, table: KeyedTable, report_folder: str) -> DataFrame:
    """Upsert a bucket's exports into a ``metadata_table`` in one commit. Matched records are replaced in full.

    Returns the incoming records with their ``action``. Unchanged records are not written.
    """
    incoming_df = deduplicate_by_values(
        drop_incomplete(load_records(source, report_folder)).drop("object_key")
    )
    changes_df = checkpoint(classify_upserts(table.read(), incoming_df))
    table.upsert(
        changes_df.filter("action != 'unchanged'"), new_where="action = 'inserted'"
    )
    return changes_df
