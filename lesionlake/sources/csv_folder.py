"""Write and read a DataFrame as a folder of CSV files with headers.

The round trip is lossless except for empty strings, which CSV cannot distinguish from null.
"""

import csv
import io
import itertools
import re
import shutil
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lesionlake.plans.tasks import run_in_tasks
from lesionlake.sources.csv_pieces import split_large_files
from lesionlake.sources.filesystem import (
    list_child_names,
    is_inside,
    put_in_place,
    qualify,
    resolve,
    write_file,
)

RECORDS_PER_FILE = 250_000

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_NAME_PATTERN = re.compile(r"part-\d{5,}\.csv")
_PARALLEL_RENAMES = 16


def validate_no_overlap(spark: SparkSession, *folders: str) -> None:
    """Raise ``ValueError`` if any output folders are identical or nested, since their files would mix."""
    for inner, outer in itertools.permutations(
        [qualify(spark, folder) for folder in folders], 2
    ):
        if is_inside(inner, outer):
            raise ValueError(f"The output folder {inner} lies inside {outer}")


def with_header_names(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Rename the columns to their CSV header names for ``write_csv``.

    Spark rejects writing names that differ only in case, so such a DataFrame is moved to a case-sensitive session.
    """
    if len({name.lower() for name in column_names}) == len(column_names):
        return df.toDF(*column_names)
    session = df.sparkSession.newSession()
    view_name = f"export_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.caseSensitive", True)
    df.createGlobalTempView(view_name)
    renamed_df = session.table(
        f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    ).toDF(*column_names)
    session.catalog.dropGlobalTempView(view_name)
    return renamed_df


def _encode_header(df: DataFrame) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(df.columns)
    return buffer.getvalue().encode()


def _list_part_files(staging_uri: str) -> list[str]:
    return [
        f"{resolve(staging_uri)[1]}/{name}"
        for name in list_child_names(staging_uri)
        if name.startswith("part-")
    ]


def _append_parts(spark: SparkSession, staging_uri: str, header: bytes) -> str:
    """Concatenate the header and the staged part files in a single task, and return the merged file's path."""

    def concat_parts(_: int) -> tuple[str]:
        filesystem, path = resolve(staging_uri)
        merged_path = f"{path}/whole-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(merged_path, compression=None) as target:
            target.write(header)
            for part_path in _list_part_files(staging_uri):
                with filesystem.open_input_stream(
                    part_path, compression=None
                ) as source:
                    shutil.copyfileobj(source, target)
        return (merged_path,)

    return run_in_tasks(spark, 1, concat_parts, "whole string")[0].whole


def _concat_parts_parallel(spark: SparkSession, staging_uri: str, header: bytes) -> str:
    """Like ``_append_parts``, but use one task per part file if the filesystem supports random-access writes."""
    filesystem, path = resolve(staging_uri)
    if filesystem.type_name != "local":
        return _append_parts(spark, staging_uri, header)
    part_paths = _list_part_files(staging_uri)
    merged_path = f"{path}/whole"
    offsets = list(
        itertools.accumulate(
            (info.size for info in filesystem.get_file_info(part_paths)),
            initial=len(header),
        )
    )
    write_file(filesystem, merged_path, header)

    def copy_part(index: int) -> None:
        with open(part_paths[index], "rb") as source, open(
            merged_path, "r+b"
        ) as target:
            target.seek(offsets[index])
            shutil.copyfileobj(source, target)

    run_in_tasks(spark, len(part_paths), copy_part)
    return merged_path


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Overwrite the export in a folder with files ``part-00000.csv`` and so on, each with a header.

    Spark's own overwrite mode would wipe the folder with whatever else is in it. Here the new parts take
    the place of the old ones instead, and old parts beyond their number keep only a header. A folder with
    any other CSV file is refused. For ``single_file``, all tasks format records and their bytes are then joined, so
    that the first part holds them all.
    """
    folder = qualify(df.sparkSession, folder)
    existing_names = [
        name for name in list_child_names(folder) if name.endswith(".csv")
    ]
    if not all(map(_PART_NAME_PATTERN.fullmatch, existing_names)):
        raise FileExistsError(f"{folder} holds CSV files that are not from an export")

    staging_uri = f"{folder}/_drafts-{uuid.uuid4().hex}"
    header = _encode_header(df)
    writer = df.write.options(**_CSV_OPTIONS, extension="tmp")
    writer.options(
        header=not single_file, maxRecordsPerFile=0 if single_file else RECORDS_PER_FILE
    ).csv(staging_uri)

    filesystem, path = resolve(folder)
    staged_paths = (
        [_concat_parts_parallel(df.sparkSession, staging_uri, header)]
        if single_file
        else _list_part_files(staging_uri)
    )
    part_paths = [f"{path}/part-{index:05d}.csv" for index in range(len(staged_paths))]
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                put_in_place, itertools.repeat(filesystem), staged_paths, part_paths
            )
        )
    filesystem.delete_dir(resolve(staging_uri)[1])
    for stale_path in {f"{path}/{name}" for name in existing_names}.difference(
        part_paths
    ):
        write_file(filesystem, stale_path, header)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_csv``. A header that does not match the schema is an error.

    Large files are first split into chunks in the shared scratch folder so they can be parsed in parallel.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "pathGlobFilter": "*.csv",
    }
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(split_large_files(spark, folder))
    )
