"""Read and write deduplicated WARC archives, where repeated payloads become revisit records referencing the first."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.expressions import literal, named_columns
from lesionlake.llm import warc_format
from lesionlake.llm.blocks import BLOCK_SIZE
from lesionlake.llm.frames import join_results, with_sql_columns
from lesionlake.llm.workspace import workspace
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.plans.tasks import Batches, map_batches
from lesionlake.sources.filesystem import list_child_names, qualify, resolve

ARCHIVE_BYTES = 1 << 30
MANIFEST = "manifest"

_DIGEST_EXPR = "'sha256:' || sha2(payload, 256)"
_RECORD_SCHEMA = pa.schema(
    [
        *((column, pa.string()) for column in warc_format.FIELDS),
        ("payload", pa.binary()),
    ]
)


def _record_id_expr(page_expr: str, collection_id: str) -> str:
    """Return SQL for a name-based UUID scoped to the collection, so a revisit can derive its original's id."""
    digest = f"md5({literal(collection_id)} || to_json({page_expr}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Find the ``original`` of each page that duplicates an earlier page's payload. Only headers are shuffled."""
    originals = (
        headers.groupBy("digest")
        .agg(*named_columns(original="min(page)", n_pages="count(*)"))
        .filter("n_pages > 1")
    )
    duplicates = lookup_join(headers, originals, "digest", "inner").filter(
        "page != original"
    )
    return duplicates.selectExpr("page AS key", "original").distinct()


def _write_files(
    records: Iterator[dict], directory: str, archive_bytes: int, compression_level: int
) -> Batches:
    filesystem, path = resolve(directory)
    for first_record in records:
        name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(warc_format.format_record(record, compression_level))
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name], "n_records": [n_records]})


def write_archives(
    pages: DataFrame,
    location: str,
    payload: str = "html",
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> None:
    """Write each ``(page_id, url, payload)`` to a new collection as a WARC record with newly generated headers.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id, then URL, becomes
    the response and the rest become revisits. Each task attempt writes its own files. The manifest, which Spark
    commits last, lists the valid ones, so an executor failure neither drops nor duplicates records.

    A null payload is written as empty, a null URL becomes ``about:blank`` and a null id sorts last. Rows equal in
    all three columns produce identical records. Other columns are not archived, and empty input produces a
    collection with no archives.
    """
    directory = qualify(pages.sparkSession, location)
    if list_child_names(directory):
        raise FileExistsError(f"{location} is not empty.")
    collection_id = uuid.uuid4().hex
    now = literal(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    content_columns = named_columns(
        url="coalesce(url, 'about:blank')", payload=f"coalesce(binary({payload}), X'')"
    )
    page_expr = f"struct(isnull(page_id) AS last, page_id, url, {_DIGEST_EXPR} AS digest) AS page"
    keyed = pages.select("page_id", *content_columns).selectExpr(page_expr, "payload")

    def build_record_fields(revisit_col: str) -> dict[str, str]:
        original = f"{revisit_col}.original"
        return {
            "record_type": f"nvl2({revisit_col}, 'revisit', 'response')",
            "record_id": _record_id_expr("page", collection_id),
            "date": now,
            "profile": f"nvl2({revisit_col}, {literal(warc_format.REVISIT_PROFILE)}, NULL)",
            "original_record_id": _record_id_expr(original, collection_id),
            "original_url": f"{original}.url",
            "original_date": f"nvl2({revisit_col}, {now}, NULL)",
            "payload_bytes": "length(payload)",
            "payload": f"nvl2({revisit_col}, NULL, payload)",
            **{name: f"page.{name}" for name in ("page_id", "url", "digest")},
        }

    def write_partition(batches: Batches) -> Batches:
        records = (record for batch in batches for record in batch.to_pylist())
        return _write_files(records, directory, archive_bytes, compression_level)

    with workspace(pages.sparkSession, "headers") as store:
        headers = store(
            keyed.filter(f"length(payload) >= {min_revisit_bytes}").select(
                "page", "page.digest"
            )
        )
        records = join_results(
            keyed, "page", _find_revisits(headers), build_record_fields
        ).drop("page")
        map_batches(
            records, write_partition, "name string, n_records bigint"
        ).write.parquet(f"{directory}/{MANIFEST}")


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of each archive in a collection written by ``write_archives``."""
    directory = qualify(spark, location)
    manifest = spark.read.schema("name string").parquet(f"{directory}/{MANIFEST}")
    return manifest.selectExpr(f"{literal(f'{directory}/')} || name AS path")


def _read_files(batches: Batches) -> Batches:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, path = resolve(uri)
        with filesystem.open_input_stream(path, compression=None) as archive:
            buffer, buffer_size = [], 0
            for record in warc_format.parse_records(archive):
                buffer.append(record)
                buffer_size += sum(len(value) for value in record.values() if value)
                if buffer_size >= BLOCK_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_size = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_records(archives: DataFrame) -> DataFrame:
    """Read each record's header fields and ``payload``, streaming the archive URIs in ``path`` on the executors."""
    paths, metrics = checkpoint_with_metrics(
        archives.select("path"), n_archives="count(*)"
    )
    schema = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA)
    records = map_batches(
        paths.repartitionByRange(max(metrics["n_archives"], 1), "path"),
        _read_files,
        schema,
    )
    return with_sql_columns(records, page_id="try_cast(page_id AS BIGINT)")


def resolve_revisits(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Join each revisit to the first response with the same digest. Only responses and revisits are returned.

    The output has ``page_id``, ``url``, ``record_type``, the original's page id as ``refers_to``, and the
    ``payload_bytes`` and SHA-256 ``payload_digest`` of the payload as read. The last three are null for a revisit
    without an original. Payloads are shuffled only if ``with_payload`` is set, which is required to merge
    collections with ``write_archives``.
    """
    payload_field = ", payload" if with_payload else ""
    body_expr = f"struct(bigint(length(payload)) AS payload_bytes, sha2(payload, 256) AS payload_digest{payload_field}) AS body"
    headers = checkpoint(
        records.selectExpr("page_id", "url", "record_type", "digest", body_expr)
    )
    responses = headers.filter("record_type = 'response'")
    first_response = named_columns(
        original="min_by(struct(page_id, body), struct(isnull(page_id), page_id, url))"
    )
    originals = (
        responses.filter("digest IS NOT NULL").groupBy("digest").agg(*first_response)
    )
    revisits = lookup_join(
        headers.filter("record_type = 'revisit'"), originals, "digest"
    )
    base_columns = ("page_id", "url", "record_type")
    resolved = revisits.selectExpr(
        *base_columns, "original.page_id AS refers_to", "original.body.*"
    )
    return responses.selectExpr(
        *base_columns, "bigint(NULL) AS refers_to", "body.*"
    ).union(resolved)
