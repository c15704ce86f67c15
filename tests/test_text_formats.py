"""Tests that CSV and JSON handling matches the Python standard library. All malformed input is synthetic."""

import csv
import io
import json
import math
import random

import pytest

from lesionlake.functions import json_text
from lesionlake.jobs.cleaning import export_table, load_records
from lesionlake.operators.summary import build_summary_document, compute_summary_entries
from lesionlake.sources import buckets, csv_folder, csv_pieces, folder_bucket
from lesionlake.sources.csv_exports import read_exports
from lesionlake.sources.csv_folder import read_csv, write_csv
from lesionlake.sources.csv_tree import read_csv_tree
from lesionlake.sources.folder_bucket import FolderBucket
from tests.compare import assert_same_rows
from tests.samples import HEADER, make_bucket, make_dataframe, write_files

BOM = b"\xef\xbb\xbf"
GROWING_LINES = "".join(f'\r\n,é{n},"a,b",,{n},,,{"x" * n}' for n in range(90))
EXPORTS = {
    "raw/good.csv": BOM + b"\r\n" * 30 + HEADER + GROWING_LINES.encode(),
    "raw/late damage.csv": HEADER + b"\n,a,b" * 40 + b"\n,\xe9,b",
    "raw/other.csv": b"image_id,dx,age,clinic\na,b,1,north\n",
    "raw/empty.csv": b"",
    "raw/upper.CSV": HEADER + b"\n,a,b",
    "raw/deep/nested.csv": HEADER + b"\n,a,b",
}


def random_strings(tokens: list[str], count: int, max_tokens: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_exports_are_parsed_correctly_when_split_into_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_bucket, "LINE_BLOCK_BYTES", 50)
    monkeypatch.setattr(buckets, "CELL_BLOCK_BYTES", 50)
    expected = [
        (
            "raw/good.csv",
            None,
            f"é{n}",
            "a,b",
            None,
            float(n),
            None,
            None,
            "x" * n or None,
        )
        for n in range(90)
    ]
    skip_reasons = [
        ("raw/late damage.csv", "not_utf8"),
        ("raw/other.csv", "unexpected_header"),
        ("raw/empty.csv", "empty"),
    ]
    for index, bucket in enumerate(
        [
            make_bucket(spark, EXPORTS),
            FolderBucket(spark, write_files(tmp_path, EXPORTS)),
        ]
    ):
        assert_same_rows(load_records(bucket, f"{tmp_path}/report{index}"), expected)
        assert_same_rows(
            spark.read.json(f"{tmp_path}/report{index}").select("object_key", "reason"),
            skip_reasons,
        )


def test_large_file_in_single_row_is_split_across_partitions(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(buckets, "CELL_BLOCK_BYTES", 500)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    blocks_df = make_bucket(spark, EXPORTS).line_blocks(
        "raw/good", "true", recursive=True
    )
    rows = sorted(
        blocks_df.selectExpr(
            "block", "content", "spark_partition_id() AS task"
        ).collect()
    )
    assert b"".join(row.content for row in rows) == EXPORTS["raw/good.csv"]
    assert (
        all(row.content.endswith(b"\n") for row in rows[:-1])
        and len({row.task for row in rows}) > 3
    )


def test_exports_support_extra_columns(spark):
    records_df = read_exports(make_bucket(spark, EXPORTS)).records(
        ["image_id", "dx", "age", "clinic"]
    )
    assert_same_rows(records_df, [("raw/other.csv", "a", "b", 1.0, "north")])


@pytest.mark.parametrize("loose", [False, True], ids=["rows", "loose"])
def test_read_csv_tree_matches_stdlib_reader(spark, tmp_path, monkeypatch, loose):
    monkeypatch.setattr(folder_bucket, "LINE_BLOCK_BYTES", 12)
    monkeypatch.setattr(buckets, "CELL_BLOCK_BYTES", 12)
    tokens = ["a", "é ", ",", '"', '""', "\n", "\r\n", "\\", '"x,\ny"']
    bodies = random_strings(tokens, 120 if loose else 600, 12)
    texts = {f"{index}.csv": "b,a,b\n" + body for index, body in enumerate(bodies)}
    expected_records, expected_skipped = [], []
    for path, text in texts.items():
        *rows, last_row = csv.reader(io.StringIO(text + "\nend", newline=""))
        if last_row != ["end"] or any(len(row) > 3 for row in rows):
            expected_skipped.append((path,))
        else:
            expected_records += [
                (path, (row + [""])[1] or None, row[0] or None, None)
                for row in rows[1:]
                if row
            ]

    files = {path: text.encode() for path, text in texts.items()}
    tree = read_csv_tree(
        FolderBucket(spark, write_files(tmp_path, files))
        if loose
        else make_bucket(spark, files)
    )
    assert_same_rows(tree.skipped.select("path"), expected_skipped)
    assert_same_rows(tree.records(["a", "b", "absent"]), expected_records)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'say "again",\r\n' * 50_000
    content = 'notes\n"' + note.replace('"', '""') + '"'
    assert (
        read_csv_tree(make_bucket(spark, {"long.csv": content.encode()}))
        .records(["notes"])
        .first()
        .notes
        == note
    )


def test_summary_document_has_empty_objects_for_missing_columns(spark):
    def summarize(files: dict) -> list:
        entries_df = compute_summary_entries(read_csv_tree(make_bucket(spark, files)))
        return [
            json.loads(row.body) for row in build_summary_document(entries_df).collect()
        ]

    (summary,) = summarize(
        {"a.csv": b"z,dx\n1,rare\n2,usual\n3,usual\n4,", "b.csv": b"y,z\n"}
    )
    empty_fields = {
        "age_statistics": {},
        "sex_distribution": {},
        "localization_distribution": {},
    }
    populated_fields = {
        "total_samples": 4,
        "columns": ["z", "dx", "y"],
        "class_distribution": {"usual": 2, "rare": 1},
    }
    assert summary == populated_fields | empty_fields
    assert list(summary["class_distribution"]) == ["usual", "rare"]
    assert summarize({"a.csv": b"age\n5\nNaN"})[0]["age_statistics"] == {
        "mean": 5,
        "std": None,
        "min": 5,
        "max": 5,
    }
    assert summarize({"a.csv": b""}) == []


def test_export_round_trip_is_lossless(spark, tmp_path):
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "\U0001f600",
        "NaN",
    ]
    texts = [None, *random_strings(tokens, 1500, 4), "long " * 5000]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
    ]
    rows = [(text, key, numbers[key % 7], text) for key, text in enumerate(texts)]
    schema = "first string, key int, number double, last string"
    export_table(
        make_dataframe(spark, rows, schema).repartition(3),
        f"{tmp_path}/multi",
        f"{tmp_path}/single",
    )
    for layout, n_files in [("multi", 3), ("single", 1)]:
        assert len(list((tmp_path / layout).iterdir())) == n_files
        expected = [
            (text or None, key, number, text or None) for text, key, number, _ in rows
        ]
        assert_same_rows(
            read_csv(spark, f"{tmp_path}/{layout}", schema), expected, tolerance=0
        )


def test_large_single_file_is_merged_and_read_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 2000)
    monkeypatch.delattr(csv_folder, "_append_parts")
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\\",
        "\0",
        "﻿",
        "\U0001f600",
        "first,key,last\n",
    ]
    texts = [*random_strings(tokens, 900, 4), '"\n' * 2500]
    rows = [(text or None, key, text or None) for key, text in enumerate(texts)]
    schema = "first string, key int, last string"
    write_csv(
        make_dataframe(spark, rows, schema).repartition(5),
        str(tmp_path),
        single_file=True,
    )
    assert [path.name for path in tmp_path.iterdir()] == ["part-00000.csv"]
    df = read_csv(spark, str(tmp_path), schema)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(df, rows)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "other string, key int, last string").collect()


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    folder = write_files(tmp_path, {"img/0/precious.png": b"x"})
    write_csv(spark.range(0, 9, numPartitions=3), folder)
    write_csv(spark.range(20, 22, numPartitions=2), folder, single_file=True)
    assert_same_rows(read_csv(spark, folder, "id bigint"), [(20,), (21,)])
    write_csv(spark.range(0), folder)
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id\n"] * 3
    assert (tmp_path / "img/0/precious.png").read_bytes() == b"x"


def test_export_rejects_nested_output_folders_and_unrelated_csv_files(spark, tmp_path):
    with pytest.raises(ValueError, match="lies inside"):
        export_table(spark.range(1), f"{tmp_path}/out", f"file://{tmp_path}/out/single")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), write_files(tmp_path, {"by hand.csv": b"x"}))
    assert [path.name for path in tmp_path.iterdir()] == ["by hand.csv"]


def test_json_object_validation_matches_stdlib_parser(spark):
    valid_json = (
        '{"a": [1, NaN, -Infinity, 1e5, "x\\"\\u00e9"], "b": {"c": null, "d": true}}'
    )
    rng = random.Random(3)
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    texts += ["{},{}", '{},"x"]', "{'a': 1}", '{"a": 1,}', "\ufeff{}", "[{}]"]
    for _ in range(2000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *"{}[],:\"\\ \n0.-e/'x"])
            + valid_json[pos + rng.randint(0, 1) :]
        )

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    df = make_dataframe(spark, [(text,) for text in [*texts, None]], "body string")
    expected = [(text, is_object(text)) for text in texts] + [(None, False)]
    assert_same_rows(df.selectExpr("body", json_text.is_object("body")), expected)
