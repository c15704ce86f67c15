"""Buckets: collections of files addressed by object key and exposed as DataFrames.

Every job works with any bucket implementation. This module provides the two that store files as table rows,
which scales to hundreds of millions of small images; ``folder_bucket`` provides the one backed by individual files.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Observation, SparkSession

from lesionlake.functions.csv_text import decode_utf8, strip_bom
from lesionlake.functions.expressions import literal, named_columns, optimizer_barrier
from lesionlake.functions.paths import strip_prefix, is_folder, has_prefix
from lesionlake.plans import joins
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.session import FILE_ROW_DEFAULTS, apply_defaults
from lesionlake.sources.filesystem import qualify, timestamped_name
from lesionlake.sources.keyed_table import KeyedTable
from lesionlake.sources.stored_rows import ROW_LOCATION_COLUMN, read_content_by_location
from lesionlake.sources.tables import empty_dataframe

BOOKKEEPING_DIR = "_lesionlake"
FAILURES_SCHEMA = "object_key string, error string"
NO_CONTENT_ERROR = "the source cannot be read"
CELL_BLOCK_BYTES = 4 << 20

_CONTENT_EXPRS = (
    "bigint(octet_length(content)) AS size_bytes",
    "content",
    "sha2(content, 256) AS sha256",
)


def require_no_failure(failures: DataFrame) -> None:
    """Raise ``OSError`` if ``failures`` (see ``FAILURES_SCHEMA``) has any rows. For jobs that need every file."""
    failure = failures.first()
    if failure:
        raise OSError(f"Could not write {failure.object_key}: {failure.error}")


class Bucket(ABC):
    """Interface for listing and reading files. Size and content are null for unreadable files."""

    spark: SparkSession

    @abstractmethod
    def listing(self, prefix: str = "") -> DataFrame:
        """List ``object_key``, ``modified_at`` and ``size_bytes`` under a prefix, including folder markers."""

    def keys(self, prefix: str = "") -> DataFrame:
        """Return only the ``object_key`` column of ``listing``, without accessing individual files."""
        return self.listing(prefix).select("object_key")

    @abstractmethod
    def objects(self, prefix: str = "", where: str = "true") -> DataFrame:
        """Return the listed files whose ``object_key`` matches the ``where`` predicate, with their ``content``."""

    @abstractmethod
    def read(self, key: str) -> bytes | None:
        """Return the content of one small file, or ``None`` if it is missing or unreadable."""

    @abstractmethod
    def fetch(
        self, keys_df: DataFrame, prefix: str = "", keys_size_bytes: int | None = None
    ) -> DataFrame:
        """Add ``content`` to rows whose ``object_key`` is listed under the prefix, without shuffling content.

        If ``joins.broadcast_size_expr`` has already been computed, pass it as ``keys_size_bytes`` to save a scan.
        """

    @abstractmethod
    def digests(
        self,
        keys_df: DataFrame,
        key: str,
        name: str,
        prefix: str = "",
        reread: bool = False,
    ) -> DataFrame:
        """Keep rows whose ``key`` column matches a file under the prefix, and add its SHA-256 as column ``name``.

        Implementations may use digests recorded at write time unless ``reread`` is set.
        """

    @abstractmethod
    def line_blocks(self, prefix: str, where: str, recursive: bool) -> DataFrame:
        """Split ``objects`` at line boundaries into rows of ``object_key``, ``block`` (0-based) and ``content``."""

    def csv_blocks(self, prefix: str, recursive: bool) -> DataFrame:
        """Decode the ``line_blocks`` of CSV files into ``text``, which is null if ``unreadable`` or not UTF-8."""
        content_expr = f"IF(block = 0, {strip_bom('content')}, content)"
        return self.line_blocks(
            prefix, "endswith(object_key, '.csv')", recursive
        ).selectExpr(
            "object_key",
            "block",
            "content IS NULL AS unreadable",
            f"{decode_utf8(content_expr)} AS text",
        )


class WritableBucket(Bucket):
    location: str

    @abstractmethod
    def put(self, files: DataFrame, new_where: str = "false") -> DataFrame:
        """Eagerly write each ``content`` under its unique ``object_key``. Each file is written atomically.

        ``new_where`` matches rows whose key is known not to exist yet. Returns failures as ``FAILURES_SCHEMA`` rows.
        """

    def copy_from(
        self, source: Bucket, copy_plan: DataFrame, prefix: str, plan_size_bytes: int
    ) -> DataFrame:
        """Copy each ``object_key`` under the source prefix to ``dest_key`` like ``put``; ``is_new`` flags new keys."""
        files = source.fetch(copy_plan, prefix, plan_size_bytes)
        return self.put(
            files.selectExpr("dest_key AS object_key", "content", "is_new"),
            new_where="is_new",
        )

    @abstractmethod
    def write(self, key: str, content: bytes) -> None:
        """Write one small file atomically, raising on failure."""

    @abstractmethod
    def make_folders(self, markers: DataFrame) -> None:
        """Create any missing folders. Each marker's ``object_key`` ends in ``/``."""

    def report_folder(self, name: str) -> str:
        """Return a unique location for a job report that sorts by time and is excluded from listings."""
        return f"{self.location}/{BOOKKEEPING_DIR}/reports/{name}/{timestamped_name()}"

    def ledger(self, name: str, schema: str, key: str) -> KeyedTable:
        """Return a file metadata table that is stored in the bucket but excluded from listings."""
        return KeyedTable(
            self.spark, f"{self.location}/{BOOKKEEPING_DIR}/{name}", schema, [key]
        )


class _RowBucket(Bucket):
    """A bucket that stores files as rows, so listing and reading are plain table scans."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        apply_defaults(spark, FILE_ROW_DEFAULTS)

    @abstractmethod
    def _rows(self) -> DataFrame:
        """Return ``object_key``, ``modified_at``, ``size_bytes``, ``content`` and ``sha256`` for every file.

        Includes ``ROW_LOCATION_COLUMN`` when available.
        """

    def _below(self, prefix: str) -> DataFrame:
        return self._rows().filter(has_prefix("object_key", prefix))

    def listing(self, prefix: str = "") -> DataFrame:
        return self.objects(prefix).drop("content")

    def objects(self, prefix: str = "", where: str = "true") -> DataFrame:
        return self._below(prefix).filter(where).drop("sha256", ROW_LOCATION_COLUMN)

    def read(self, key: str) -> bytes | None:
        matches = (
            self._rows()
            .filter(f"object_key = {literal(key)}")
            .select("content")
            .collect()
        )
        return matches[0].content if matches else None

    def fetch(
        self, keys_df: DataFrame, prefix: str = "", keys_size_bytes: int | None = None
    ) -> DataFrame:
        """Add ``content`` by broadcasting a small key set, or shuffling a large one to the tasks reading its files."""
        if keys_size_bytes is None:
            keys_df, metrics = checkpoint_with_metrics(
                keys_df, size=joins.broadcast_size_expr()
            )
            keys_size_bytes = metrics["size"]
        rows = self._below(prefix)
        if (
            keys_size_bytes > joins.BROADCAST_BYTES
            and ROW_LOCATION_COLUMN in rows.columns
        ):
            return read_content_by_location(
                checkpoint(
                    keys_df.join(
                        rows.select("object_key", ROW_LOCATION_COLUMN), "object_key"
                    )
                )
            )
        lookup_df = joins.broadcast_within_limit(keys_df, keys_size_bytes)
        return rows.select("object_key", "content").join(lookup_df, "object_key")

    def digests(
        self,
        keys_df: DataFrame,
        key: str,
        name: str,
        prefix: str = "",
        reread: bool = False,
    ) -> DataFrame:
        # Hash before the join to avoid shuffling file content.
        digest_expr = "sha2(content, 256)" if reread else "sha256"
        return keys_df.join(
            self._below(prefix).selectExpr(
                f"object_key AS {key}", f"{digest_expr} AS {name}"
            ),
            key,
        )

    def line_blocks(self, prefix: str, where: str, recursive: bool) -> DataFrame:
        depth_filter = (
            f"({recursive} OR NOT contains({strip_prefix('object_key', prefix)}, '/'))"
        )
        # Latin-1 maps each byte to one character. Split after the first newline in every byte range but the first.
        range_text = (
            f"decode(substring(content, start + 1, {CELL_BLOCK_BYTES}), 'ISO-8859-1')"
        )
        range_starts = f"sequence(0, coalesce(length(content), 0), {CELL_BLOCK_BYTES})"
        boundary_expr = (
            rf"IF(start = 0, 0, start + nullif(instr({range_text}, '\n'), 0))"
        )
        boundaries_expr = (
            f"array_compact(transform({range_starts}, start -> {boundary_expr}))"
        )
        block_expr = "substring(content, edge + 1, coalesce(get(edges, k + 1), length(content)) - edge)"
        return (
            self.objects(prefix, f"{depth_filter} AND {where}")
            .selectExpr(
                "object_key",
                "content",
                f"{optimizer_barrier(boundaries_expr)} AS edges",
            )
            .selectExpr(
                "object_key",
                f"posexplode(transform(edges, (edge, k) -> {block_expr})) AS (block, content)",
            )
            .hint("rebalance")
        )


class TableBucket(_RowBucket):
    """A read-only view of a DataFrame with a unique key column, ``modified_at`` and ``content``.

    Apply ``with_row_location`` to large tables first; otherwise fetching many files requires a shuffle join.
    """

    def __init__(self, files: DataFrame, key: str = "object_key"):
        super().__init__(files.sparkSession)
        location_columns = {ROW_LOCATION_COLUMN}.intersection(files.columns)
        self._files = files.selectExpr(
            f"{key} AS object_key", "modified_at", *_CONTENT_EXPRS, *location_columns
        )

    def _rows(self) -> DataFrame:
        return self._files


class PackedBucket(_RowBucket, WritableBucket):
    """A bucket that packs files into Parquet. Each ``put`` or ``remove`` is atomic across all its keys."""

    TABLE = "objects"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.location = qualify(spark, location)
        schema = "object_key string, modified_at timestamp, size_bytes bigint, content binary, sha256 string"
        self._table = self.ledger(self.TABLE, schema, "object_key")

    @classmethod
    def copy_of(cls, source: Bucket, location: str) -> "PackedBucket":
        bucket = cls(source.spark, location)
        bucket.absorb(source)
        return bucket

    def absorb(self, source: Bucket) -> None:
        """Upsert every object from ``source``, preserving modification times, folder markers and unreadable files."""
        self._table.upsert(
            source.objects().selectExpr("object_key", "modified_at", *_CONTENT_EXPRS)
        )

    def _rows(self) -> DataFrame:
        return self._table.read(with_places=True)

    def put(self, files: DataFrame, new_where: str = "false") -> DataFrame:
        is_unreadable = "size_bytes IS NULL"
        observation = Observation()
        rows = self._stamped(files).observe(
            observation, *named_columns(n_unread=f"count_if({is_unreadable})")
        )
        # A row marked both new and deleted is a no-op, so an unreadable source leaves the stored file intact.
        written_df = self._table.upsert(
            rows,
            delete_where=is_unreadable,
            new_where=f"{is_unreadable} OR ({new_where})",
        )
        if not observation.get["n_unread"]:
            return empty_dataframe(self.spark, FAILURES_SCHEMA)
        return written_df.filter(is_unreadable).selectExpr(
            "object_key", f"{literal(NO_CONTENT_ERROR)} AS error"
        )

    def write(self, key: str, content: bytes) -> None:
        self.put(
            self.spark.sql(
                f"SELECT {literal(key)} AS object_key, X'{content.hex()}' AS content"
            )
        )

    def make_folders(self, markers: DataFrame) -> None:
        missing_markers = markers.join(
            self.listing().filter(is_folder("object_key")), "object_key", "left_anti"
        )
        self.put(
            missing_markers.selectExpr("object_key", "X'' AS content"), new_where="true"
        )

    def remove(self, keys: DataFrame) -> None:
        """Logically delete each ``object_key`` in a new commit, without modifying existing Parquet files."""
        self._table.upsert(
            self._stamped(keys.selectExpr("object_key", "binary(NULL) AS content")),
            delete_where="true",
        )

    def compact(self) -> None:
        """Rewrite the remaining rows after a large delete, so reads need no join and old folders can expire."""
        self._table.compact()

    @staticmethod
    def _stamped(files: DataFrame) -> DataFrame:
        payload_df = files.drop("modified_at", "size_bytes")
        return payload_df.selectExpr(
            "* EXCEPT (content)", "current_timestamp() AS modified_at", *_CONTENT_EXPRS
        )
