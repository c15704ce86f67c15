"""Run Python code on Arrow batches in Spark tasks, for file I/O, image processing and matrix products."""

import itertools
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_SCAN_BYTES_PER_TASK = 32 << 20
COSTLY_ROWS_PER_TASK = 8192
OUTPUT_BATCH_BYTES = 32 << 20
VECTORS_PER_SUM = 32

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def artifact_folder() -> Path:
    """Create a folder for code that Spark serves to current and future executors for the application's lifetime."""
    folder = Path(SparkFiles.getRootDirectory(), f"build-{uuid.uuid4().hex}")
    folder.mkdir()
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    If the package runs from an archive, it was submitted with ``--py-files`` and is already on the executors.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        archive_path = artifact_folder() / f"{_PACKAGE_DIR.name}-modules.zip"
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        sc.addPyFile(archive_path.as_uri())
        _shipped_app_ids.add(sc.applicationId)


def repartition_if_small(df: DataFrame, key: str, n_rows: int = 0) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled.

    Scans are partitioned by bytes, so small rows end up in few tasks. If ``n_rows`` is given, the partition count
    scales to keep each task at roughly ``COSTLY_ROWS_PER_TASK`` rows or fewer.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * max(1, math.ceil(n_rows / (cores * COSTLY_ROWS_PER_TASK)))
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(n_tasks, key)
        if estimated_bytes <= n_tasks * SMALL_SCAN_BYTES_PER_TASK
        else df
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def _enable_allocator_reuse() -> None:
    """Allocate and free a large block so that the C allocator reuses smaller blocks instead of calling mmap for each.

    Without this, a worker spends half its time on page faults for image-sized temporary buffers.
    """
    np.empty(30 << 20, np.uint8)


def _payload_bytes(values: tuple) -> int:
    return sum(
        len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 0)
        for value in values
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Any],
    input_cols: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
    batch_size: int | None = None,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``func`` to each row's ``input_cols``. ``None`` results become nulls.

    Results can be much larger than their inputs (a file read by key, an upscaled thumbnail), so output
    batches are split by byte size. Other columns pass through as Arrow slices. If ``batch_size`` is set,
    ``func`` receives the inputs of up to that many rows and returns one result per row.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in {*drop, *added_schema.names}]
    )
    added_types = to_arrow_schema(added_schema).types

    def build_output_batch(
        batch: pa.RecordBatch, end: int, results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = (
            batch.select(passthrough_schema.names)
            .slice(end - len(results), len(results))
            .columns
        )
        added_arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*results), added_types)
        ]
        return pa.record_batch(
            passthrough_arrays + added_arrays,
            names=passthrough_schema.names + added_schema.names,
        )

    def compute_results(batch: pa.RecordBatch) -> Iterator[tuple | None]:
        arguments = zip(*(batch[name].to_pylist() for name in input_cols))
        if batch_size:
            return itertools.chain.from_iterable(
                map(func, itertools.batched(arguments, batch_size))
            )
        return itertools.starmap(func, arguments)

    def append_columns(batches: Batches) -> Batches:
        _enable_allocator_reuse()
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, result in enumerate(compute_results(batch), 1):
                results.append(result or (None,) * len(added_schema))
                buffered_bytes += _payload_bytes(results[-1])
                if buffered_bytes >= OUTPUT_BATCH_BYTES or end == batch.num_rows:
                    yield build_output_batch(batch, end, results)
                    results, buffered_bytes = [], 0

    return map_batches(
        df, append_columns, StructType(passthrough_schema.fields + added_schema.fields)
    )


def run_in_tasks(
    spark: SparkSession,
    n_tasks: int,
    func: Callable[[int], tuple | None],
    output_ddl: str = "nothing boolean",
) -> list[Row]:
    """Call ``func`` in a separate task for each index in ``range(n_tasks)`` and collect the small results in order."""
    return with_computed_columns(
        spark.range(n_tasks, numPartitions=max(n_tasks, 1)), func, ["id"], output_ddl
    ).collect()


def _vector_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([vector.astype(np.float64).tobytes()])], names=["vector"]
    )


def _add_vectors(batches: Batches) -> Batches:
    vectors = [
        np.frombuffer(vector)
        for batch in batches
        for vector in batch["vector"].to_pylist()
    ]
    if vectors:
        yield _vector_batch(sum(vectors))


def sum_over_partitions(
    df: DataFrame, n_partitions: int, agg_func: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Aggregate each non-empty partition to a vector and sum the vectors. The caller must bound the partition size.

    Uses a tree reduction so that each task and the driver receive only a few vectors.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        _enable_allocator_reuse()
        non_empty_batches = [batch for batch in batches if batch.num_rows]
        if non_empty_batches:
            yield _vector_batch(agg_func(pa.Table.from_batches(non_empty_batches)))

    vectors = map_batches(df, aggregate_partition, "vector binary")
    while n_partitions > VECTORS_PER_SUM:
        n_partitions = -(-n_partitions // VECTORS_PER_SUM)
        repartitioned = vectors.repartition(n_partitions).sortWithinPartitions("vector")
        vectors = map_batches(repartitioned, _add_vectors, "vector binary")
    return sum(np.frombuffer(row.vector) for row in vectors.collect())
