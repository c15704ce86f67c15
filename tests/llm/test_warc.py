"""WARC archives are well-formed, deduplicate payloads and round-trip every page, even after task failures."""

import gzip
import hashlib
import io
import re

import pytest

from lesionlake.llm import warc
from lesionlake.llm.warc_format import parse_records
from tests.compare import assert_same_rows
from tests.samples import make_dataframe
from tests.test_lost_tasks import fail_first_attempt

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic payload that mimics the boundary between two records.
BODY_WITH_WARC_HEADER = "é" * 40 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def read_back(spark, location, **options):
    return warc.resolve_revisits(
        warc.read_records(warc.list_archives(spark, str(location))), **options
    )


def test_pages_round_trip_and_duplicates_reference_first_occurrence(
    spark, tmp_path, without_broadcasts
):
    pages = [
        (5, BODY_WITH_WARC_HEADER, 2),
        (2, BODY_WITH_WARC_HEADER, None),
        (None, BODY_WITH_WARC_HEADER, 2),
        (3, None, None),
        (4, "", None),
    ]
    pages += [
        (6, "x" * 99, None),
        (7, "x" * 99, None),
        (8, "y" * 100, None),
        (9, "y" * 100, 8),
    ]
    pages += [(10, "z" * 9_000_000, None)]
    pages_df = make_dataframe(
        spark,
        [
            (page_id, f"http://a.test/{page_id}\r\nb c", html)
            for page_id, html, _ in pages
        ],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages_df.repartition(2), str(tmp_path), archive_bytes=1000)

    expected = []
    for page_id, html, original_id in pages:
        payload = (html or "").encode()
        warc_type = "revisit" if original_id else "response"
        url = f"http://a.test/{page_id}%0D%0Ab%20c"
        expected.append(
            (
                page_id,
                url,
                warc_type,
                original_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    assert_same_rows(read_back(spark, tmp_path, with_payload=True), expected)

    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert (
        len(archives) > 2
        and b"".join(archives).count(BODY_WITH_WARC_HEADER.encode()) == 1
    )
    records = {
        record["page_id"]: record
        for record in parse_records(io.BytesIO(b"".join(archives)))
    }
    assert len({record["record_id"] for record in records.values()}) == len(pages)
    assert re.fullmatch(
        r"<urn:uuid:\w{8}-\w{4}-3\w{3}-8\w{3}-\w{12}>", records["2"]["record_id"]
    )
    assert all(
        records["5"][f"original_{field}"] == records["2"][field]
        for field in ("record_id", "url", "date")
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    pages = spark.range(0, 30, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id % 3, 200) AS html"
    )
    warc.write_archives(fail_first_attempt(pages), str(tmp_path))
    (tmp_path / "left by a lost task.warc.gz").write_bytes(b"\x1f\x8b")
    expected = [
        (page_id, page_id % 3 if page_id > 2 else None) for page_id in range(30)
    ]
    assert_same_rows(
        read_back(spark, tmp_path).select("page_id", "refers_to"), expected
    )


def test_reads_external_archive_with_other_record_types_and_orphan_revisits(
    spark, tmp_path
):
    (tmp_path / "foreign.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:X\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    records = warc.read_records(
        make_dataframe(spark, [(f"file:{tmp_path}/foreign.warc",)], "path string")
    )
    assert_same_rows(
        warc.resolve_revisits(records), [(None, None, "revisit", None, None, None)]
    )


# Synthetic corrupt archives.
@pytest.mark.parametrize(
    "archive",
    [b"HTTP/1.1", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\nWARC-"],
)
def test_corrupt_archive_raises(archive):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(archive)))
