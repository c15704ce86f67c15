"""Split large CSV exports at record boundaries so they can be parsed in parallel.

Spark reads a multiline CSV file in a single task because it cannot locate record boundaries. In an export, every
quote opens a field, closes one or is escaped by doubling. A newline therefore ends a record if and only if an even
number of quotes precedes it, and tasks can count the quotes in each byte range independently.
"""

import itertools

import numpy as np
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from lesionlake.plans.scratch import scratch_folder
from lesionlake.plans.tasks import run_in_tasks
from lesionlake.sources.filesystem import file_type, qualify, resolve, write_file

# Target chunk size. Only files larger than twice this size are split.
PIECE_BYTES = 32 << 20


def _read_range(uri: str, start: int, stop: int) -> bytes:
    filesystem, path = resolve(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(stop - start, start)


def _find_record_offsets(spark: SparkSession, uri: str, size: int) -> list[int]:
    """Return the offset just past the first record ending in each byte range. The first offset ends the header."""
    byte_ranges = list(itertools.pairwise([*range(0, size, PIECE_BYTES), size]))

    def scan_range(index: int) -> tuple[int, list[int | None]]:
        start, stop = byte_ranges[index]
        content = np.frombuffer(_read_range(uri, start, stop), np.uint8)
        quote_offsets, newline_offsets = (
            np.flatnonzero(content == ord(char)) for char in '"\n'
        )
        parities = np.searchsorted(quote_offsets, newline_offsets) % 2
        candidates = (newline_offsets[parities == parity] for parity in (0, 1))
        return len(quote_offsets), [
            start + int(offsets[0]) + 1 if len(offsets) else None
            for offsets in candidates
        ]

    scan_results = run_in_tasks(
        spark,
        len(byte_ranges),
        scan_range,
        "n_quotes bigint, start_by_parity array<bigint>",
    )
    quotes_before = itertools.accumulate(
        (row.n_quotes for row in scan_results), initial=0
    )
    record_starts = (
        row.start_by_parity[n_quotes % 2]
        for row, n_quotes in zip(scan_results, quotes_before)
    )
    return [start for start in record_starts if start is not None]


def _split_file(spark: SparkSession, uri: str, size: int) -> str:
    """Split a file into chunks that repeat its header. Return their new folder, or ``uri`` if one chunk suffices."""
    boundaries = sorted({*_find_record_offsets(spark, uri, size), size})
    if len(boundaries) <= 2:
        return uri
    folder = scratch_folder(spark, "csv")

    def write_chunk(index: int) -> None:
        chunk = _read_range(uri, 0, boundaries[0]) + _read_range(
            uri, boundaries[index], boundaries[index + 1]
        )
        write_file(*resolve(f"{folder}/piece-{index:05d}.csv"), chunk)

    run_in_tasks(spark, len(boundaries) - 1, write_chunk)
    return folder


def split_large_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the input paths for an export, replacing each large file with a folder of its chunks."""
    uri = qualify(spark, folder)
    if file_type(uri) != arrow_fs.FileType.Directory:
        return [folder]
    filesystem, path = resolve(uri)
    file_sizes = {
        f"{uri}/{entry.base_name}": entry.size
        for entry in filesystem.get_file_info(arrow_fs.FileSelector(path))
        if entry.is_file
        and entry.extension == "csv"
        and not entry.base_name.startswith(("_", "."))
    }
    if max(file_sizes.values(), default=0) <= 2 * PIECE_BYTES:
        return [folder]
    return [
        _split_file(spark, file, size) if size > 2 * PIECE_BYTES else file
        for file, size in file_sizes.items()
    ]
