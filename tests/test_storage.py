"""Tests for data integrity and atomic writes in keyed tables, folder buckets and packed buckets."""

import hashlib

import pytest

from lesionlake.sources import filesystem, keyed_table
from lesionlake.sources.buckets import PackedBucket
from lesionlake.sources.folder_bucket import FolderBucket, open_bucket
from lesionlake.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows
from tests.samples import make_bucket, read_bucket_files, make_dataframe, write_files

SCHEMA = "k string, part int, v int"
FILES = {
    "a/empty.png": b"",
    "a/_hidden/.deep": b"\0\xff",
    "a/s p+%41:[é]*\\.gz": b"not compressed",
    "ab": b"beside the folder",
}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["k", "part"])


def test_upsert_updates_inserts_and_deletes_by_key(spark, table):
    assert table.read().collect() == []
    table.upsert(
        make_dataframe(spark, [("a", 1, 1), ("a", None, 2), ("b", 1, 3)], SCHEMA)
    )
    snapshot_df = table.read()
    table.upsert(
        make_dataframe(spark, [("a", None, 4), ("b", 1, None), ("c", 1, 5)], SCHEMA),
        "v IS NULL",
        new_where="k = 'c'",
    )
    assert_same_rows(table.read(), [("a", 1, 1), ("a", None, 4), ("c", 1, 5)])
    table.upsert(
        make_dataframe(spark, [("b", 1, 6), ("c", 1, 7)], SCHEMA), new_where="k = 'b'"
    )
    assert_same_rows(
        table.read(), [("a", 1, 1), ("a", None, 4), ("b", 1, 6), ("c", 1, 7)]
    )
    assert_same_rows(snapshot_df, [("a", 1, 1), ("a", None, 2), ("b", 1, 3)])


def test_failed_or_empty_upsert_leaves_table_unchanged(spark, table):
    table.upsert(make_dataframe(spark, [("a", 1, 1)], SCHEMA))
    previous_commit = table.last_commit()
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "'a' AS k", "int(id) AS part", "int(1 / (3 - id)) AS v"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    table.upsert(make_dataframe(spark, [], SCHEMA))
    assert table.last_commit() == previous_commit
    assert_same_rows(table.read(), [("a", 1, 1)])


def test_upsert_fails_when_concurrent_writer_commits_first(spark, table, monkeypatch):
    original_write = table._write
    concurrent_writer = KeyedTable(spark, table.location, SCHEMA, table.keys)

    def write_after_concurrent_commit(*args):
        concurrent_writer.upsert(make_dataframe(spark, [("rival", 1, 1)], SCHEMA))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="Another writer"):
        table.upsert(make_dataframe(spark, [("slow", 1, 1)], SCHEMA))
    assert_same_rows(table.read(), [("rival", 1, 1)])


def test_changes_are_compacted_when_threshold_is_exceeded(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGES_BEFORE_COMPACTION", 2)
    for batch_id, row in enumerate([("a", 1, 1), ("b", 1, 2), ("a", 1, None)]):
        table.upsert(
            make_dataframe(spark, [row], SCHEMA),
            delete_where="v IS NULL",
            batch_id=batch_id,
        )
    assert (len(table.last_commit().changes), table.last_commit().batch_id) == (1, 2)
    assert_same_rows(table.read(), [("b", 1, 2)])


def test_small_changes_are_compacted_without_rewriting_large_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_BEFORE_COMPACTION", 2)
    expected = dict.fromkeys(range(100), 0)
    table.upsert(
        make_dataframe(spark, [("k", *row) for row in expected.items()], SCHEMA)
    )
    (base,) = table.last_commit().changes
    for part, value in [
        (1, 1),
        (2, None),
        (1, 3),
        (200, 4),
        (200, None),
        (3, None),
        (3, 7),
    ]:
        table.upsert(
            make_dataframe(spark, [("k", part, value)], SCHEMA),
            delete_where="v IS NULL",
        )
        expected[part] = value
        assert (
            table.last_commit().changes[0] == base
            and len(table.last_commit().changes) <= 4
        )
    assert_same_rows(
        table.read(),
        [("k", part, value) for part, value in expected.items() if value is not None],
    )


def test_bucket_round_trip_preserves_keys_and_content(spark, bucket):
    assert bucket.listing().collect() == []
    assert bucket.put(make_bucket(spark, FILES).objects()).collect() == []
    bucket.make_folders(
        make_dataframe(spark, [("a/nothing here/",)], "object_key string")
    )
    assert read_bucket_files(bucket) == FILES

    sizes_by_key = {
        row.object_key: row.size_bytes for row in bucket.listing("a/").collect()
    }
    assert sizes_by_key.items() >= {
        ("a/empty.png", 0),
        ("a/_hidden/.deep", 2),
        ("a/nothing here/", 0),
    }
    assert "ab" not in sizes_by_key
    digests_df = bucket.digests(
        make_dataframe(spark, [("ab",), ("missing",)], "wanted string"),
        "wanted",
        "digest",
    )
    assert_same_rows(digests_df, [("ab", hashlib.sha256(FILES["ab"]).hexdigest())])
    assert type(open_bucket(spark, bucket.location)) is type(bucket)


def test_put_rejects_null_content_and_preserves_existing_file(spark, bucket):
    bucket.write("kept", b"old")
    failures_df = bucket.put(
        make_bucket(spark, {"kept": None, "never": None, "fine": b"x"}).objects()
    )
    assert {row.object_key for row in failures_df.collect()} == {"kept", "never"}
    assert [bucket.read(key) for key in ("kept", "never", "fine")] == [
        b"old",
        None,
        b"x",
    ]


def test_folder_listing_is_not_auto_broadcast(spark, tmp_path):
    keys_df = FolderBucket(spark, write_files(tmp_path, {"a": b""})).keys()
    joined_df = (
        spark.range(10**9)
        .selectExpr("string(id) AS object_key")
        .join(keys_df, "object_key")
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_folder_bucket_rejects_invalid_or_conflicting_keys_and_continues(
    spark, tmp_path
):
    bucket = FolderBucket(spark, write_files(tmp_path / "bucket", {"taken/file": b""}))
    invalid_keys = [
        "../escaped",
        "/rooted",
        "a//b",
        "a/./b",
        "_lesionlake/x",
        "nul\0",
        "n" * 300,
    ]
    invalid_keys += ["taken", "taken/file/below"]
    failures_df = bucket.put(
        make_bucket(
            spark, {**dict.fromkeys(invalid_keys, b"x"), "unread": None, "fine": b"x"}
        ).objects()
    )
    assert {row.object_key for row in failures_df.collect()} == {
        *invalid_keys,
        "unread",
    }
    assert read_bucket_files(bucket) == {"taken/file": b"", "fine": b"x"}
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


def test_removing_objects_from_packed_copy_keeps_underlying_files(spark, tmp_path):
    packed_copy = PackedBucket.copy_of(
        make_bucket(spark, {**FILES, "unread": None}), str(tmp_path)
    )
    paths_before = set(tmp_path.rglob("*"))
    packed_copy.remove(packed_copy.keys("a/"))
    packed_copy.compact()
    assert read_bucket_files(packed_copy) == {"ab": FILES["ab"], "unread": None}
    assert paths_before < set(tmp_path.rglob("*"))


def test_unpacked_landing_area_cannot_be_opened_as_packed_bucket(spark, tmp_path):
    with pytest.raises(FileExistsError, match="loose landing area"):
        open_bucket(spark, write_files(tmp_path, {"raw/sheet.csv": b""}), packed=True)


def test_is_inside_compares_normalized_paths(spark, tmp_path):
    folder = filesystem.qualify(spark, str(tmp_path / "out"))
    assert filesystem.is_inside(f"file://{tmp_path}/other/../out/x", folder)
    assert filesystem.is_inside(folder, folder)
    assert not filesystem.is_inside(f"{folder}put", folder)
