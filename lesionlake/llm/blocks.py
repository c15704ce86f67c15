"""Process text within tasks in blocks of a few megabytes, and pack numeric arrays for bulk transfer between tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lesionlake.functions.expressions import named_columns, quoted
from lesionlake.plans.tasks import Batches, map_batches

BLOCK_SIZE = 4 << 20
TEXT = "coalesce(string(text), '')"


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. ``[0, 1, 0, 1, 2]`` for lengths ``[2, 3]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, end) ranges that exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes + 1)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def split_into_blocks(batches: Batches, column: str = "text") -> Batches:
    """Split batches into blocks with about ``BLOCK_SIZE`` bytes or elements in the given string or array column."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, end in chunk_ranges(
            length_fn(batch[column]).fill_null(0).to_numpy(), BLOCK_SIZE
        ):
            yield batch.slice(start, end - start)


def with_block_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence[pa.Array | np.ndarray | list]],
    output_ddl: str,
    **input_exprs: str,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by calling ``compute_fn`` on each block's ``input_exprs``.

    The inputs are SQL expressions whose values are passed as Arrow arrays. The first one determines the block size.
    """
    added_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_cols = df.drop(*added_schema.names).columns
    passthrough_exprs = {
        f"_{position}": quoted(name) for position, name in enumerate(passthrough_cols)
    }
    input_df = df.select(*named_columns(**passthrough_exprs, **input_exprs))
    schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )

    def append_columns(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, next(iter(input_exprs))):
            outputs = compute_fn(**{name: block[name] for name in input_exprs})
            yield pa.record_batch(
                [
                    *block.columns[: len(passthrough_cols)],
                    *map(pa.array, outputs, arrow_types),
                ],
                names=schema.names,
            )

    return map_batches(input_df, append_columns, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run of ``values``, delimited by ``offsets``, into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array of ``dtype`` values and its row offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
