"""The model store: three JSON reports per run under ``models/RUN/``, and a pointer to the current run."""

import pyarrow as pa
from pyspark.sql import DataFrame

from lesionlake.functions import csv_text, json_text
from lesionlake.functions.expressions import literal, named_columns
from lesionlake.sources.buckets import WritableBucket, require_no_failure

# Storage layout and report schemas.
MODELS_PREFIX = "models/"
LATEST_POINTER_KEY = "models/latest.txt"
METRICS, MAPPING, SUMMARY = DOCUMENTS = ("metrics", "class_mapping", "metadata_summary")
METRICS_SCHEMA = (
    "accuracy double, precision double, recall double, f1_score double, "
    "confusion_matrix array<array<string>>, class_labels array<string>, per_class_metrics struct<"
    "precision: array<double>, recall: array<double>, f1_score: array<double>, support: array<decimal(19, 0)>>"
)
MAPPING_SCHEMA = "map<string, string>"
SUMMARY_SCHEMA = "total_samples decimal(19, 0), age_statistics struct<mean: double>"

_DOCUMENT_KEY_PATTERN = rf"^{MODELS_PREFIX}([^/]+)/({'|'.join(DOCUMENTS)})\.json\z"


def document_key(run_id: str, document: str) -> str:
    return f"concat({literal(MODELS_PREFIX)}, {run_id}, '/', {document}, '.json')"


def run_folder_name(run_id: str) -> str:
    """A run's id as it is, or a digest of an id that cannot name a folder or be told by the pointer."""
    is_valid_expr = rf"""{run_id} = {json_text.strip_whitespace(run_id)} AND octet_length({run_id}) <= 255
        AND {run_id} NOT IN ('', '.', '..', {literal(LATEST_POINTER_KEY.removeprefix(MODELS_PREFIX))})
        AND NOT {run_id} RLIKE r'[/\x00]'"""
    return f"IF({is_valid_expr}, {run_id}, concat('run-', sha2({run_id}, 256)))"


def extract_run_documents(objects_df: DataFrame) -> DataFrame:
    """Extract reports from a batch or streaming DataFrame of ``object_key``, ``modified_at`` and ``body``.

    Each row has a ``run_id`` and ``document`` name. ``body`` is null unless it is exactly one JSON object.
    """
    return objects_df.filter(f"object_key RLIKE r'{_DOCUMENT_KEY_PATTERN}'").selectExpr(
        f"regexp_extract(object_key, r'{_DOCUMENT_KEY_PATTERN}', 1) AS run_id",
        f"regexp_extract(object_key, r'{_DOCUMENT_KEY_PATTERN}', 2) AS document",
        "modified_at",
        f"IF({json_text.is_object('body')}, body, NULL) AS body",
    )


def documents_of(objects_df: DataFrame, run_id: str | None) -> DataFrame:
    """Extract one run's reports. The key filter is pushed down, so no other report is parsed."""
    keys_sql = ", ".join(
        document_key(literal(run_id), literal(name)) for name in DOCUMENTS
    )
    return extract_run_documents(objects_df.filter(f"object_key IN ({keys_sql})"))


def resolve_latest_pointer(pointer_writes_df: DataFrame) -> str | None:
    """Return the run ID in the latest pointer version, without falling back to older versions."""
    latest_df = pointer_writes_df.orderBy(
        "written_at", "version_id", ascending=False
    ).limit(1)
    latest_row = latest_df.selectExpr(json_text.strip_whitespace("body")).first()
    return latest_row[0] if latest_row else None


def _decode_run_documents(files_df: DataFrame) -> DataFrame:
    return extract_run_documents(
        files_df.selectExpr(
            "object_key", "modified_at", f"{csv_text.decode_utf8('content')} AS body"
        )
    )


class ModelStore:
    """Model runs stored in a bucket. Reads are never cached, so resolving the pointer again reloads the current run."""

    def __init__(self, bucket: WritableBucket):
        self.bucket = bucket

    def current_run_id(self) -> str | None:
        pointer = self.bucket.read(LATEST_POINTER_KEY)
        return None if pointer is None else pointer.decode(errors="replace").strip()

    def documents(self) -> DataFrame:
        """Read the reports of all runs, as returned by ``extract_run_documents``."""
        return _decode_run_documents(
            self.bucket.objects(
                MODELS_PREFIX, f"object_key RLIKE r'{_DOCUMENT_KEY_PATTERN}'"
            )
        )

    def documents_of(self, run_id: str | None) -> DataFrame:
        """Read one run's reports by key, without listing the bucket. See ``extract_run_documents``."""
        keys = [f"{MODELS_PREFIX}{run_id}/{name}.json" for name in DOCUMENTS if run_id]
        content_by_key = {
            key: content
            for key in keys
            if (content := self.bucket.read(key)) is not None
        }
        files_table = pa.table(
            {
                "object_key": pa.array(content_by_key, pa.string()),
                "content": pa.array(content_by_key.values(), pa.binary()),
            }
        )
        return _decode_run_documents(
            self.bucket.spark.createDataFrame(files_table).selectExpr(
                "*", "timestamp(NULL) AS modified_at"
            )
        )

    def run_folder(self, run_id: str) -> str:
        """Return the folder URI for a run's other artifacts, such as its model."""
        if (
            self.bucket.spark.sql(
                f"VALUES ({run_folder_name(literal(run_id))})"
            ).first()[0]
            != run_id
        ):
            raise ValueError(f"The run id {run_id!r} cannot name a folder")
        return f"{self.bucket.location}/{MODELS_PREFIX}{run_id}"

    def write_documents(self, documents_df: DataFrame) -> None:
        """Write each ``body`` to the key for its ``run_id`` and ``document``. Raises if any write fails."""
        file_columns = named_columns(
            object_key=document_key("run_id", "document"),
            content="encode(body, 'UTF-8')",
        )
        require_no_failure(self.bucket.put(documents_df.select(*file_columns)))

    def point_to(self, run_id: str) -> None:
        """Set the current run. Call this last, so an interrupted job never publishes an incomplete run."""
        self.bucket.write(LATEST_POINTER_KEY, f"{run_id}\n".encode())
