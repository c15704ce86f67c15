"""Tests that the upload, sort, purge and cleaning jobs produce the expected files, even if rerun or interrupted."""

import os

import pyarrow.parquet as pq
import pytest

from lesionlake.jobs import cleaning, relabelling, sorting
from lesionlake.jobs.upload import upload, upload_folder, upload_tags_table
from lesionlake.plans import joins
from lesionlake.sources.buckets import PackedBucket, TableBucket
from lesionlake.sources.class_folders import Tree
from lesionlake.sources.csv_folder import read_csv
from lesionlake.sources.folder_bucket import FolderBucket
from lesionlake.sources.stored_rows import with_row_location
from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
    make_bucket,
    read_bucket_files,
    make_dataframe,
    write_files,
    local_path,
)

SOURCE = {
    "img/a/x.png": b"first",
    "img/b/x.png": b"second",
    "img/.hidden": b"",
    "notes/sheet.csv": b"text",
}
LANDED = {"raw/img/x.png": b"first", "raw/img/.hidden": b"", "raw/sheet.csv": b"text"}

RAW = {
    "raw/sheet.csv": HEADER
    + b"\n,a,nevus,,30\n,a,wart,,99\n,b,nevus\n,c,cyst,,50\n,d,\n,,nevus\n",
    "raw/img/a.png": b"",
    "raw/img/redo/a.png": b"loses to an empty file",
    "raw/img/a.v2.JPG": b"second view",
    "raw/img/b.png": b"picture of b",
    "raw/img/c.png": None,
    "raw/img/d.png": b"no diagnosis",
}
SORTED = {
    "cleaned/img/0/a.png": b"",
    "cleaned/img/0/a.v2.JPG": b"second view",
    "cleaned/img/0/b.png": b"picture of b",
}
ORIGINALS = {"raw/img/a.png", "raw/img/a.v2.JPG", "raw/img/b.png"}


@pytest.fixture
def labels(spark):
    mapping_df = make_dataframe(
        spark, [("nevus", 0), ("cyst", 1)], "dx_name string, dx_label bigint"
    )
    return (
        make_dataframe(
            spark, [("a", 0), ("b", 0), ("c", 1)], "image_id string, dx_label bigint"
        ),
        mapping_df,
    )


@pytest.fixture
def raw(spark, tmp_path):
    return PackedBucket.copy_of(make_bucket(spark, RAW), str(tmp_path / "raw copy"))


def get_modified_times(bucket) -> dict:
    return dict(
        bucket.listing()
        .filter("NOT endswith(object_key, '/')")
        .select("object_key", "modified_at")
        .collect()
    )


def test_upload_copies_and_tags_files_idempotently(spark, bucket):
    source = make_bucket(spark, {**SOURCE, "img/0/x.png": None})
    counts = upload(source, bucket, "clinic").counts
    assert (counts.n_done, counts.n_collisions, counts.n_failed, counts.succeeded) == (
        3,
        1,
        1,
        False,
    )
    assert read_bucket_files(bucket) == LANDED
    assert ("raw/img/x.png", "clinic", "x.png", "img/a/x.png") in upload_tags_table(
        bucket
    ).read().collect()

    state_before = get_modified_times(bucket), upload_tags_table(bucket).last_commit()
    assert {row.action for row in upload(source, bucket, "clinic").files.collect()} == {
        "unchanged",
        None,
    }
    assert (
        get_modified_times(bucket),
        upload_tags_table(bucket).last_commit(),
    ) == state_before

    changed_df = upload(
        make_bucket(spark, {"img/x.png": b"fifth", "new": b"n"}), bucket
    ).files
    assert_same_rows(
        changed_df.select("dest_key", "action"),
        [("raw/img/x.png", "replaced"), ("raw/new", "added")],
    )
    assert read_bucket_files(bucket) == {
        **LANDED,
        "raw/img/x.png": b"fifth",
        "raw/new": b"n",
    }


def test_upload_continues_after_read_and_write_errors(spark, tmp_path):
    destination = write_files(tmp_path / "bucket", {"raw/sheet.csv/in the way": b""})
    source = write_files(
        tmp_path / "source", {**SOURCE, os.fsdecode(b"img/not utf-8 \xe9.png"): b"x"}
    )
    result = upload_folder(spark, source, destination)
    assert (result.counts.n_done, result.counts.n_failed, result.counts.succeeded) == (
        2,
        2,
        False,
    )
    errors_df = result.files.filter("status = 'error'").selectExpr(
        "object_key", "error IS NOT NULL"
    )
    assert_same_rows(
        errors_df, [("notes/sheet.csv", True), ("img/not utf-8 \\xe9.png", False)]
    )
    assert (tmp_path / "bucket/raw/img/x.png").read_bytes() == b"first"


def test_upload_rejects_source_that_is_not_a_directory_or_contains_destination(
    spark, tmp_path
):
    write_files(tmp_path, {"file": b""})
    for source, error in [
        ("missing", FileNotFoundError),
        ("file", NotADirectoryError),
        ("", ValueError),
    ]:
        with pytest.raises(error):
            upload_folder(spark, str(tmp_path / source), str(tmp_path / "bucket"))


def test_resumed_sort_replaces_truncated_copy_and_skips_completed_copies(
    spark, bucket, labels
):
    source = make_bucket(spark, RAW)
    sorting.sort_images(source, bucket, *labels, only="object_key = 'raw/img/a.png'")
    bucket.put(make_bucket(spark, {"cleaned/img/0/b.png": b"pict"}).objects())
    mtime_before = get_modified_times(bucket)["cleaned/img/0/a.png"]

    actions_df = (
        sorting.sort_images(source, bucket, *labels)
        .files.select("object_key", "action")
        .dropna()
    )
    assert_same_rows(
        actions_df, zip(sorted(ORIGINALS), ["unchanged", "added", "replaced"])
    )
    assert read_bucket_files(bucket) == SORTED
    assert get_modified_times(bucket)["cleaned/img/0/a.png"] == mtime_before
    assert bucket.listing().filter("object_key = 'cleaned/img/1/'").count() == 1


def test_purge_defaults_to_dry_run_and_deletes_only_verified_originals(
    spark, raw, bucket, labels
):
    sort_result = sorting.sort_images(raw, bucket, *labels)
    bucket.put(make_bucket(spark, {"cleaned/img/0/b.png": b"picture of x"}).objects())
    verified_keys = ORIGINALS - {"raw/img/b.png"}

    dry_run_df = sorting.purge_originals(raw, bucket, sort_result)
    assert_same_rows(
        dry_run_df.select("object_key", "deleted"),
        [(key, False) for key in verified_keys],
    )
    assert read_bucket_files(raw) == RAW
    assert (
        sorting.purge_originals(raw, bucket, sort_result, delete=True)
        .filter("deleted")
        .count()
        == 2
    )
    assert read_bucket_files(raw).keys() == RAW.keys() - verified_keys
    assert sorting.purge_originals(raw, bucket, sort_result, delete=True).count() == 0


def test_failed_deletion_is_reported_and_preserves_originals(
    spark, raw, labels, monkeypatch, caplog
):
    def raise_permission_error(keys):
        raise PermissionError("read-only")

    monkeypatch.setattr(raw, "remove", raise_permission_error)
    purge_df = sorting.purge_originals(
        raw, raw, sorting.sort_images(raw, raw, *labels), delete=True
    )
    assert [row.deleted for row in purge_df.collect()] == [False] * 3
    assert "could not be deleted" in caplog.text
    assert read_bucket_files(raw) == RAW | SORTED


def test_clean_rejects_folder_bucket_purge_and_missing_columns_before_writing(
    spark, tmp_path
):
    folder_bucket = FolderBucket(spark, str(tmp_path))
    with pytest.raises(ValueError, match="packed"):
        cleaning.clean(folder_bucket, folder_bucket, purge=True)
    with pytest.raises(ValueError, match="needs the columns"):
        cleaning.clean(folder_bucket, folder_bucket, columns=["image_id", "dx"])
    assert list(tmp_path.iterdir()) == []


def test_clean_with_purge_is_idempotent(spark, raw, bucket):
    root = local_path(bucket.location)
    expected = [
        ("a", 30.0, "unknown", 0.0),
        ("b", 30.0, "unknown", 0.0),
        ("c", 50.0, "unknown", 1.0),
    ]
    for _ in range(2):
        result = cleaning.clean(raw, bucket, purge=True)
        assert (result.table.n_records_before, result.table.n_records_after) == (6, 3)
        assert read_bucket_files(bucket, "cleaned/img/") == SORTED
        assert read_bucket_files(raw).keys() == RAW.keys() - ORIGINALS
        assert (
            root / "cleaned/label_mapping/part-00000.csv"
        ).read_text() == "dx_name,dx_label\nnevus,0\ncyst,1\n"
        for folder in (cleaning.TABLE, cleaning.SINGLE_FILE_PREFIX):
            output_df = read_csv(spark, f"{root}/{folder}", result.table.rows.schema)
            assert_same_rows(
                output_df.select("image_id", "age", "sex", "dx_label"), expected
            )


def read_training_images(tree: Tree) -> dict:
    return {
        row.path.removeprefix(tree.prefix): row.content
        for row in tree.read_images().collect()
    }


def test_clean_rerun_applies_updated_and_removed_diagnoses_after_purge(
    spark, raw, bucket, monkeypatch
):
    cleaning.clean(raw, bucket, single_file=False, purge=True)
    tree = Tree(bucket, "cleaned/img/")
    root = local_path(bucket.location)
    csvs_before = {path: path.read_bytes() for path in root.glob("cleaned/**/*.csv")}
    raw.write("raw/sheet.csv", b"a sheet,with another header\n")
    with pytest.raises(ValueError, match="No record"):
        cleaning.clean(raw, bucket)
    assert {
        path: path.read_bytes() for path in root.glob("cleaned/**/*.csv")
    } == csvs_before

    raw.write("raw/sheet.csv", HEADER + b"\n,a,\n,b,wart\n,c,cyst\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(relabelling, "require_no_failure", lambda _: 1 / 0)
        cleaning.clean(raw, bucket, single_file=False)
    cleaning.clean(raw, bucket, single_file=False)
    assert read_training_images(tree) == {"1/b.png": b"picture of b"}
    assert read_bucket_files(bucket, "cleaned/img/").items() >= SORTED.items()

    raw.write("raw/sheet.csv", HEADER + b"\n,a,nevus\n")
    cleaning.clean(raw, bucket, single_file=False)
    if isinstance(bucket, FolderBucket):
        tree = Tree(FolderBucket(spark, f"{root}/cleaned/img"))
    assert read_training_images(tree) == {"0/a.png": b"", "0/a.v2.JPG": b"second view"}
    assert tree.current_keys().filter("endswith(object_key, '1/')").count() == 0


def test_clean_unions_csvs_with_different_headers_and_infers_types(spark, tmp_path):
    csv_files = {
        "raw/a.csv": b"sex,age,dx,image_id,dx_type,localization,Size,size,,size,dx_label\n"
        b"f,30,cyst,x,t,l,+07,1.5,?,?,9\n",
        "raw/b.csv": b"image_id,dx,dx_type,age,sex,localization,ok,size\n"
        b"x,wart\ny,wart,t,n/a,f,l,TRUE,2\ny,mole,t,,f,l,TRUE,3",
        "raw/c.csv": b"image_id,dx\nz,wart\n",
    }
    table = cleaning.clean(
        make_bucket(spark, csv_files), FolderBucket(spark, str(tmp_path)), columns=None
    ).table
    assert [dtype for _, dtype in table.rows.dtypes[6:9]] == [
        "int",
        "boolean",
        "double",
    ]
    header, *lines = (
        (tmp_path / "cleaned/single/part-00000.csv").read_text().splitlines()
    )
    assert header.startswith(
        "image_id,dx,dx_type,age,sex,localization,Size,ok,size,dx_label,sex_encoded,"
    )
    assert sorted(lines) == [
        "x,cyst,t,30.0,f,l,7,,1.5,0.0,0.0,0.0,0.0",
        "y,wart,t,30.0,f,l,,true,2.0,1.0,0.0,0.0,0.0",
    ]
    rejected_df = spark.read.json(f"{tmp_path}/_lesionlake/reports/rejected_exports/*")
    assert_same_rows(
        rejected_df.select("object_key", "reason"), [("raw/c.csv", "missing_columns")]
    )


def test_large_copy_jobs_do_not_shuffle_file_content(
    spark, tmp_path, labels, monkeypatch, settings
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    files = {f"img/{'ab?'[n % 3]}.{n}.png": bytes([n]) * n for n in range(50)}
    pq.write_table(
        make_bucket(spark, files).objects().toArrow(),
        tmp_path / "a b%+.parquet",
        row_group_size=7,
    )
    source = TableBucket(
        with_row_location(spark.read.parquet(f"{tmp_path}/a b%+.parquet"))
    )
    target = PackedBucket(spark, f"{tmp_path}/data")
    plans = []
    target.write("raw/img/a.0.png", b"to be replaced")

    def put_spy(df, new_where="false"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return PackedBucket.put(target, df, new_where)

    monkeypatch.setattr(target, "put", put_spy)
    upload(source, target)
    sorting.sort_images(target, target, *labels)
    assert read_bucket_files(target, "raw/") == {
        f"raw/{path}": content for path, content in files.items()
    }
    assert read_bucket_files(target, "cleaned/") == {
        f"cleaned/img/0/{path[4:]}": files[path] for path in files if "?" not in path
    }
    assert all(
        "Exchange" in plan and "content" not in plan.partition("Exchange")[2]
        for plan in plans[:2]
    )
    digests_df = target.digests(
        target.keys().toDF("key"), "key", "digest", "cleaned/", reread=True
    )
    assert (
        "StringStartsWith(object_key,cleaned/)"
        in digests_df._jdf.queryExecution().executedPlan().toString()
    )


def test_keep_labels_preserves_existing_labels_when_frequencies_change(spark, tmp_path):
    existing_files = {
        "cleaned/label_mapping/part-00000.csv": b"dx_name,dx_label\ngone,0\ncyst,1\n"
    }
    output = PackedBucket(spark, write_files(tmp_path, existing_files))
    cleaning.clean(make_bucket(spark, RAW), output, keep_labels=True)
    assert_same_rows(
        cleaning.read_label_mapping(output), [("gone", 0), ("cyst", 1), ("nevus", 2)]
    )
    assert read_bucket_files(output) == {
        key.replace("/0/", "/2/"): content for key, content in SORTED.items()
    }


def test_upserting_unchanged_exports_creates_no_new_version(spark, raw, tmp_path):
    table = cleaning.metadata_table(spark, str(tmp_path / "table"))
    for action in ("inserted", "unchanged"):
        assert {
            row.action
            for row in cleaning.upsert_exports(
                raw, table, f"{tmp_path}/{action}"
            ).collect()
        } == {action}
    assert table.last_commit().version == 1
