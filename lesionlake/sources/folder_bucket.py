"""A bucket of individual files in a folder or under an object-store prefix accessible to all executors.

Spark's ``binaryFile`` source skips empty and hidden files and is read-only, so tasks list, read and
write files directly. Only keys are shuffled; file content is read by the task that needs it.
"""

import functools
import hashlib
import itertools
import math

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.paths import RAW_PREFIX, is_folder
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.plans.tasks import Batches, map_batches, with_computed_columns
from lesionlake.sources.buckets import (
    BOOKKEEPING_DIR,
    FAILURES_SCHEMA,
    NO_CONTENT_ERROR,
    Bucket,
    PackedBucket,
    WritableBucket,
    require_no_failure,
)
from lesionlake.sources.filesystem import (
    file_type,
    list_folder,
    create_file_atomically,
    qualify,
    read_file,
    resolve,
    write_file,
)
from lesionlake.sources.tables import empty_dataframe

FILES_PER_TASK = 2_000
LINE_BLOCK_BYTES = 16 << 20

_LISTING_SCHEMA = "object_key string, modified_at timestamp, size_bytes bigint"
_LISTING_BATCH_SIZE = 10_000
_INTERNAL_PREFIX = f"{BOOKKEEPING_DIR}/"
_SEEK_BYTES = 1 << 16
_FILE_ERRORS = (OSError, ValueError)

_resolve_root = functools.cache(resolve)


def _resolve_key(root: str, key: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a key to a filesystem and path, rejecting keys that escape the bucket or alias another key."""
    segments = key.removesuffix("/").split("/")
    if {"", ".", "..", BOOKKEEPING_DIR}.intersection(segments):
        raise ValueError(f"{key!r} cannot be a path in a folder")
    filesystem, base_path = _resolve_root(root)
    return filesystem, "/".join([base_path, *segments])


def _list_folders(root: str, batches: Batches) -> Batches:
    filesystem, base_path = _resolve_root(root)
    for folder in (key for batch in batches for key in batch["object_key"].to_pylist()):
        entries = list_folder(filesystem, f"{base_path}/{folder}".rstrip("/"))
        for page in itertools.batched(
            (entry for entry in entries if entry[0] != _INTERNAL_PREFIX),
            _LISTING_BATCH_SIZE,
        ):
            names, modified_times, sizes = zip(*page)
            yield pa.record_batch(
                {
                    "object_key": [folder + name for name in names],
                    "modified_at": pa.array(modified_times, pa.timestamp("us", "UTC")),
                    "size_bytes": sizes,
                }
            )


def _size_if_readable(root: str, key: str, size: int) -> tuple[int | None]:
    try:
        if not key.endswith("/"):
            filesystem, path = _resolve_key(root, key)
            filesystem.open_input_file(path).close()
        return (size,)
    except _FILE_ERRORS:
        return (None,)


def _read(root: str, key: str) -> tuple[bytes | None]:
    try:
        return (b"" if key.endswith("/") else read_file(*_resolve_key(root, key)),)
    except _FILE_ERRORS:
        return (None,)


def _hash_file(root: str, key: str) -> tuple[bool, str | None]:
    try:
        return True, hashlib.sha256(read_file(*_resolve_key(root, key))).hexdigest()
    except FileNotFoundError:
        return False, None
    except _FILE_ERRORS:
        return True, None


def _next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        line_end = file.read_at(_SEEK_BYTES, offset - 1).find(b"\n")
        if line_end >= 0:
            return offset + line_end
        offset += _SEEK_BYTES
    return min(offset, file.size())


def _read_lines(
    root: str, block_bytes: int, key: str, block: int
) -> tuple[bytes | None]:
    try:
        filesystem, path = _resolve_key(root, key)
        with filesystem.open_input_file(path) as file:
            start, end = (
                _next_line_start(file, boundary * block_bytes)
                for boundary in (block, block + 1)
            )
            return (file.read_at(end - start, start) if end > start else b"",)
    except _FILE_ERRORS:
        return (None,)


def _staging_dir(root: str) -> str:
    return f"{_resolve_root(root)[1]}/{BOOKKEEPING_DIR}/drafts"


def _write_object(root: str, key: str, content: bytes) -> None:
    filesystem, path = _resolve_key(root, key)
    if key.endswith("/"):
        filesystem.create_dir(path)
    else:
        write_file(filesystem, path, content, staging=_staging_dir(root))


def _try_write_object(root: str, key: str, content: bytes | None) -> tuple[str | None]:
    if content is None:
        return (NO_CONTENT_ERROR,)
    try:
        _write_object(root, key, content)
    except _FILE_ERRORS as error:
        return (str(error),)
    return (None,)


def _try_copy_object(
    source_root: str, root: str, key: str, dest_key: str
) -> tuple[str | None]:
    """Copy an object and return any error. Same-filesystem copies are native, so the content bypasses the task."""
    try:
        (source_fs, source_path), (dest_fs, dest_path) = _resolve_key(
            source_root, key
        ), _resolve_key(root, dest_key)
        if dest_fs.equals(source_fs):
            create_file_atomically(
                dest_fs,
                dest_path,
                functools.partial(dest_fs.copy_file, source_path),
                _staging_dir(root),
            )
        else:
            _write_object(root, dest_key, read_file(source_fs, source_path))
    except _FILE_ERRORS as error:
        return (str(error),)
    return (None,)


class FolderBucket(WritableBucket):
    """A bucket of individual files under ``location``. Each write is atomic, so task retries are safe."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify(spark, location)

    def listing(self, prefix: str = "") -> DataFrame:
        entries_df = self._deal(self._walk(prefix))
        get_size = functools.partial(_size_if_readable, self.location)
        return checkpoint(
            with_computed_columns(
                entries_df, get_size, ["object_key", "size_bytes"], "size_bytes bigint"
            )
        )

    def keys(self, prefix: str = "") -> DataFrame:
        return self._walk(prefix).select("object_key")

    def objects(self, prefix: str = "", where: str = "true") -> DataFrame:
        files_df = self.fetch(self._walk(prefix).filter(where))
        return files_df.selectExpr(
            "object_key",
            "modified_at",
            "bigint(octet_length(content)) AS size_bytes",
            "content",
        )

    def read(self, key: str) -> bytes | None:
        return _read(self.location, key)[0]

    def fetch(
        self,
        requests_df: DataFrame,
        prefix: str = "",
        requests_bytes: int | None = None,
    ) -> DataFrame:
        read = functools.partial(_read, self.location)
        return with_computed_columns(
            self._deal(requests_df), read, ["object_key"], "content binary"
        )

    def digests(
        self,
        requests_df: DataFrame,
        key: str,
        name: str,
        prefix: str = "",
        reread: bool = False,
    ) -> DataFrame:
        hash_file = functools.partial(_hash_file, self.location)
        hashed_df = with_computed_columns(
            self._deal(requests_df), hash_file, [key], f"_exists boolean, {name} string"
        )
        return hashed_df.filter("_exists").drop("_exists")

    def line_blocks(self, prefix: str, where: str, recursive: bool) -> DataFrame:
        files_df = self._walk(prefix, recursive).filter(
            f"NOT {is_folder('object_key')} AND {where}"
        )
        blocks_df = files_df.selectExpr(
            "object_key",
            f"explode(sequence(0L, size_bytes DIV {LINE_BLOCK_BYTES})) AS block",
        )
        read = functools.partial(_read_lines, self.location, LINE_BLOCK_BYTES)
        return with_computed_columns(
            self._deal(blocks_df, per_task=8),
            read,
            ["object_key", "block"],
            "content binary",
        )

    def put(self, files_df: DataFrame, new_where: str = "false") -> DataFrame:
        columns = ["object_key", "content"]
        write = functools.partial(_try_write_object, self.location)
        return self._failures(
            with_computed_columns(
                files_df.select(*columns),
                write,
                columns,
                "error string",
                drop=["content"],
            )
        )

    def copy_from(
        self, source: Bucket, transfers_df: DataFrame, prefix: str, transfers_bytes: int
    ) -> DataFrame:
        if not isinstance(source, FolderBucket):
            return super().copy_from(source, transfers_df, prefix, transfers_bytes)
        copy = functools.partial(_try_copy_object, source.location, self.location)
        results_df = with_computed_columns(
            self._deal(transfers_df), copy, ["object_key", "dest_key"], "error string"
        )
        return self._failures(results_df.selectExpr("dest_key AS object_key", "error"))

    def _failures(self, results_df: DataFrame) -> DataFrame:
        failures_df, metrics = checkpoint_with_metrics(
            results_df.filter("error IS NOT NULL"), n_failures="count(*)"
        )
        return (
            failures_df
            if metrics["n_failures"]
            else empty_dataframe(self.spark, FAILURES_SCHEMA)
        )

    def write(self, key: str, content: bytes) -> None:
        _write_object(self.location, key, content)

    def make_folders(self, markers_df: DataFrame) -> None:
        require_no_failure(
            self.put(markers_df.selectExpr("object_key", "X'' AS content"))
        )

    def _deal(self, keys_df: DataFrame, per_task: int = FILES_PER_TASK) -> DataFrame:
        """Repartition by file count, since Spark would size partitions by the small byte size of the keys."""
        keys_df, metrics = checkpoint_with_metrics(keys_df, n_keys="count(*)")
        return keys_df.repartition(self._n_tasks(metrics["n_keys"], per_task))

    def _n_tasks(self, n_keys: int, per_task: int) -> int:
        return max(
            1,
            min(n_keys, self.spark.sparkContext.defaultParallelism),
            math.ceil(n_keys / per_task),
        )

    def _walk(self, prefix: str, recursive: bool = True) -> DataFrame:
        """List a directory tree breadth-first, distributing each level's folders across tasks."""
        list_folders = functools.partial(_list_folders, self.location)
        # An RDD has no size estimate. Starting from a literal would make a huge listing look small enough to broadcast.
        folders_df = self.spark.createDataFrame(
            self.spark.sparkContext.parallelize([(prefix,)], 1), "object_key string"
        )
        level_dfs = []
        while True:
            entries_df = map_batches(folders_df, list_folders, _LISTING_SCHEMA)
            level_df, metrics = checkpoint_with_metrics(
                entries_df, n_folders=f"count_if({is_folder('object_key')})"
            )
            level_dfs.append(level_df)
            if not (recursive and metrics["n_folders"]):
                return functools.reduce(DataFrame.union, level_dfs)
            n_tasks = self._n_tasks(metrics["n_folders"], FILES_PER_TASK)
            folders_df = (
                level_df.filter(is_folder("object_key"))
                .select("object_key")
                .repartition(n_tasks)
            )


def open_bucket(
    spark: SparkSession, location: str, must_exist: bool = False, packed: bool = False
) -> WritableBucket:
    """Open a ``PackedBucket`` if ``packed`` is set or one exists at ``location``, otherwise a ``FolderBucket``."""
    location = qualify(spark, location)
    location_type = file_type(location)
    if location_type == arrow_fs.FileType.NotFound and must_exist:
        raise FileNotFoundError(f"There is no folder at {location}")
    if location_type not in (arrow_fs.FileType.NotFound, arrow_fs.FileType.Directory):
        raise NotADirectoryError(f"{location} is not a folder")
    if packed and file_type(f"{location}/{RAW_PREFIX}") != arrow_fs.FileType.NotFound:
        raise FileExistsError(
            f"{location} holds a loose landing area, which a packed bucket there would hide"
        )
    if (
        packed
        or file_type(f"{location}/{BOOKKEEPING_DIR}/{PackedBucket.TABLE}")
        == arrow_fs.FileType.Directory
    ):
        return PackedBucket(spark, location)
    return FolderBucket(spark, location)
