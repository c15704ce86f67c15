"""Read the ``content`` of selected Parquet rows by location, shuffling only the read requests."""

import itertools
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from lesionlake.plans.tasks import OUTPUT_BATCH_BYTES, Batches, map_batches
from lesionlake.sources.filesystem import resolve

ROW_LOCATION_COLUMN = "stored_at"


def with_row_location(scan_df: DataFrame) -> DataFrame:
    """Add ``ROW_LOCATION_COLUMN`` (file, split and row index) to a direct batch or streaming Parquet scan."""
    location_expr = "struct(_metadata.file_path AS file, _metadata.file_block_start AS split, _metadata.row_index AS row)"
    return scan_df.selectExpr("*", f"{location_expr} AS {ROW_LOCATION_COLUMN}")


def _read_row_contents(uri: str, row_indices: np.ndarray) -> Iterator[pa.Array]:
    """Yield the content at ascending ``row_indices`` in size-bounded batches, skipping unneeded row groups."""
    filesystem, path = resolve(unquote(uri))
    with pq.ParquetFile(path, filesystem=filesystem, buffer_size=1 << 20) as file:
        group_end = 0
        for group_index in range(file.num_row_groups):
            row_group = file.metadata.row_group(group_index)
            row_offset, group_end = group_end, group_end + row_group.num_rows
            pending_indices = row_indices[
                slice(*np.searchsorted(row_indices, [row_offset, group_end]))
            ]
            batch_size = np.clip(
                OUTPUT_BATCH_BYTES
                * row_group.num_rows
                // max(row_group.total_byte_size, 1),
                1,
                512,
            )
            batches = file.iter_batches(
                int(batch_size), [group_index], ["content"], use_threads=False
            )
            while len(pending_indices):
                content = next(batches)["content"]
                batch_indices, pending_indices = np.split(
                    pending_indices,
                    [np.searchsorted(pending_indices, row_offset + len(content))],
                )
                yield content.take(batch_indices - row_offset).cast(pa.binary())
                row_offset += len(content)


def _fetch_content_batches(batches: Batches) -> Batches:
    for batch in batches:
        uris = batch[ROW_LOCATION_COLUMN].field("file").to_pylist()
        row_indices = batch[ROW_LOCATION_COLUMN].field("row").to_numpy()
        offset = 0
        for uri, requests in itertools.groupby(uris):
            for content in _read_row_contents(
                uri, row_indices[offset : offset + len(list(requests))]
            ):
                yield batch.slice(offset, len(content)).drop_columns(
                    ROW_LOCATION_COLUMN
                ).append_column("content", content)
                offset += len(content)


def read_content_by_location(requests_df: DataFrame) -> DataFrame:
    """Replace ``ROW_LOCATION_COLUMN`` with the ``content`` it references. Tasks read about as much as scan tasks."""
    n_splits = (
        requests_df.select(
            f"{ROW_LOCATION_COLUMN}.file", f"{ROW_LOCATION_COLUMN}.split"
        )
        .distinct()
        .count()
    )
    partitioned_df = requests_df.repartition(
        max(n_splits, 1), f"{ROW_LOCATION_COLUMN}.file", f"{ROW_LOCATION_COLUMN}.split"
    ).sortWithinPartitions(ROW_LOCATION_COLUMN)
    return map_batches(
        partitioned_df,
        _fetch_content_batches,
        StructType(
            [
                *requests_df.drop(ROW_LOCATION_COLUMN).schema,
                StructField("content", BinaryType()),
            ]
        ),
    )
