"""End-to-end tests from input files to served statistics, run as queries and through the CLI on real folders."""

import json
import os
from collections import Counter

import pytest

from lesionlake.cli import main
from lesionlake.imaging.saved_model import ImageModel
from lesionlake.queries import exports, inputs, landing, models, training_set
from lesionlake.sources.folder_bucket import FolderBucket
from lesionlake.sources.model_store import ModelStore
from lesionlake.streaming.files import watch_folder
from tests.compare import assert_same_rows, run_duckdb_query
from tests.samples import read_bucket_files, write_files, read_rows, write_dataset


def test_training_job_beats_baseline_and_reports_match_predictions(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        inputs, "empty_store", lambda _: ModelStore(FolderBucket(spark, str(tmp_path)))
    )
    predictions = models.train_image_classifier(spark, small).collect()
    (run_dir,) = (tmp_path / "models").iterdir()
    reports = ("metrics", "class_mapping", "metadata_summary", "history")
    metrics, mapping, summary, history = (
        json.loads((run_dir / f"{name}.json").read_text()) for name in reports
    )

    undecodable = spark.read.json(
        [
            str(path)
            for path in tmp_path.glob("_lesionlake/reports/undecodable_images/*")
        ]
    )
    validation_paths = [
        row.path
        for row in predictions + undecodable.filter("split = 'validation'").collect()
    ]
    sql = f"SELECT path FROM ({training_set.STRATIFIED_SPLIT_SQL}) WHERE split = 'validation'"
    assert_same_rows(zip(validation_paths), run_duckdb_query(small, sql))

    classes = sorted(map(str, range(12)))
    confusion = Counter((row.class_name, row.predicted_class) for row in predictions)
    assert mapping == {name: index for index, name in enumerate(classes)}
    assert metrics["confusion_matrix"] == [
        [confusion[true, predicted] for predicted in classes] for true in classes
    ]
    assert (
        metrics["accuracy"]
        >= max(metrics["per_class_metrics"]["support"]) / len(predictions) + 0.15
    )
    assert [epoch["val_accuracy"] for epoch in history if epoch["is_best"]] == [
        pytest.approx(metrics["accuracy"])
    ]
    assert all(1 / 12 <= row.confidence <= 1 for row in predictions)
    assert summary["total_samples"] == len(
        run_duckdb_query(small, training_set.CSV_TREE_SQL)
    )
    assert (run_dir / "model/best.npz").exists()


def test_saved_model_is_self_contained_and_classifies_another_dataset(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        inputs, "empty_store", lambda _: ModelStore(FolderBucket(spark, str(tmp_path)))
    )
    predictions = models.score_with_saved_model(spark, small).collect()
    scored = [row for row in predictions if row.status == "scored"]
    majority_count = max(Counter(row.class_name for row in scored).values())
    assert sum(
        row.predicted_class == row.class_name for row in scored
    ) >= majority_count + 0.15 * len(scored)
    assert all(
        row[3:] == (None, None, None) for row in predictions if row not in scored
    )

    (model_dir,) = tmp_path.glob("models/*/model")
    model = ImageModel.load(spark, str(model_dir))
    assert (model.extractor.size, model.extractor.location) == (
        (96, 128),
        f"file:{model_dir}/network.onnx",
    )
    with pytest.raises(ValueError, match="another network"):
        model.require(inputs.load_saved_extractor(spark, small))
    with pytest.raises(ValueError, match="incomplete"):
        ImageModel.load(
            spark,
            write_files(
                tmp_path / "part",
                {"model.json": (model_dir / "model.json").read_bytes()},
            ),
        )
    with pytest.raises(ValueError, match="belong together"):
        ImageModel.load(
            spark, write_files(model_dir, {"network.onnx": b"another network"})
        )


def test_pipeline_serves_model_that_beats_majority_class_baseline(spark, small):
    stats = models.upload_to_served_model(spark, small).collect()
    landed_sql = f"SELECT landing_key AS object_key, content FROM ({landing.UPLOADS_SQL}) WHERE status = 'uploaded'"
    labels_sql = f"SELECT dx, dx_label::INT, sum(n_files)::INT FROM ({exports.CLEAN_RAW_BUCKET_SQL}) GROUP BY ALL"
    expected = run_duckdb_query(
        small, f"WITH raw_objects AS ({landed_sql}) {labels_sql}"
    )
    assert_same_rows([(row.dx, row.dx_label, row.n_files) for row in stats], expected)
    assert [
        row.class_index for row in sorted(stats, key=lambda row: str(row.dx_label))
    ] == list(range(len(stats)))
    assert all(row.support <= row.n_files // 5 for row in stats)
    total = sum(row.support for row in stats)
    (accuracy,) = {row.accuracy for row in stats}
    assert accuracy == pytest.approx(
        sum(row.recall * row.support for row in stats) / total
    )
    assert accuracy >= max(row.support for row in stats) / total + 0.15


def test_pipeline_publishes_nothing_without_images(spark, tiny, tmp_path):
    weight_rows = [tuple(row.values()) for row in read_rows(tiny, "network_weights")]
    folder = write_dataset(tmp_path, tiny, keep_base=False, network_weights=weight_rows)
    assert models.upload_to_served_model(spark, folder).collect() == []


def test_cli_runs_pipeline_from_source_folder_to_served_model(
    spark, tiny, tmp_path, capsys
):
    uploads = {
        row["path"]: row["content"]
        for row in read_rows(tiny, "upload_files")
        if row["content"] is not None
    }
    source = write_files(tmp_path / "source", uploads)
    data = f"{tmp_path}/data"
    store = f"{tmp_path}/store"
    network_args = [
        "--weights",
        f"{tiny}/network_weights.parquet",
        "--image-size",
        "32",
        "48",
    ]

    def run_cli(*args: str) -> list[dict]:
        capsys.readouterr()
        assert main(args) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    assert main(["report", "health", store]) == 1
    run_cli("upload", source, data)
    run_cli("clean", data, data, "--verify")
    cleaned_images = list((tmp_path / "data/cleaned/img").glob("*/*"))
    assert cleaned_images
    assert all(
        path.read_bytes() == (tmp_path / "data/raw/img" / path.name).read_bytes()
        for path in cleaned_images
    )
    expirable = spark.read.csv(
        f"{data}/_lesionlake/reports/safe_to_expire/*", header=True
    )
    assert_same_rows(expirable, [(f"raw/img/{path.name}",) for path in cleaned_images])

    train_args = [
        "--csv",
        f"{data}/cleaned/table",
        "--epochs",
        "2",
        "--run-id",
        "first",
        "--publish",
    ]
    run_cli("train", f"{data}/cleaned/img", store, *network_args, *train_args)
    health = {
        "requested_run": "first",
        "model_loaded": True,
        "last_updated": "first",
        "has_summary": True,
    }
    assert run_cli("report", "health", store) == [health]
    (info,) = run_cli("report", "info", store)
    assert info["num_classes"] == len(list((tmp_path / "data/cleaned/img").iterdir()))
    assert info["total_samples_evaluated"] == sum(
        row["support"] for row in run_cli("report", "statistics", store)
    )

    model_dir = f"{store}/models/first/model"
    with pytest.raises(ValueError, match=r"trained with the size \(32, 48\)"):
        main(
            [
                "score",
                data,
                f"{tmp_path}/scores",
                "--model",
                model_dir,
                "--image-size",
                "224",
                "224",
            ]
        )
    run_cli("score", data, f"{tmp_path}/scores", "--model", model_dir)
    predictions = [
        row.prediction for row in spark.read.parquet(f"{tmp_path}/scores").collect()
    ]
    assert len(predictions) >= len(cleaned_images)
    assert set(predictions) - {None} <= set(info["class_labels"].split(","))
    run_cli(
        "features",
        data,
        f"{tmp_path}/features",
        *network_args,
        "--prefix",
        "cleaned/img/",
    )
    assert spark.read.parquet(f"{tmp_path}/features").count() == len(cleaned_images)
    assert [row["action"] for row in run_cli("merge", data, f"{tmp_path}/table")] == [
        "inserted"
    ]


def test_watch_ingests_most_recently_modified_files(spark, tmp_path):
    source = tmp_path / "so urce%"
    for name, mtime in [
        ("img/a/x y%+.png", 2e9),
        ("img/late but older/x y%+.png", 1e9),
        ("other/sheet.csv", 1e9),
    ]:
        write_files(source, {name: name.encode()})
        os.utime(source / name, (mtime, mtime))
        assert main(["watch", f"file://{source}/", f"{tmp_path}/bucket"]) == 0
    landed_files = read_bucket_files(FolderBucket(spark, f"{tmp_path}/bucket"))
    assert landed_files == {
        "raw/img/x y%+.png": b"img/a/x y%+.png",
        "raw/sheet.csv": b"other/sheet.csv",
    }


def test_streaming_watch_ingests_hidden_and_empty_files(spark, tmp_path):
    files = {
        "img/_b.png": b"b",
        "img/.c.png": b"c",
        "img/empty.png": b"",
        "_batch/sheet.csv": b"s",
    }
    bucket = FolderBucket(spark, f"{tmp_path}/bucket")
    source = FolderBucket(spark, write_files(tmp_path / "source", files))
    query = watch_folder(source, bucket).start(processingTime="1 hour")
    while not query.lastProgress:
        query.awaitTermination(0.2)
    query.stop()
    assert read_bucket_files(bucket) == {
        f"raw/{path.removeprefix('_batch/')}": content
        for path, content in files.items()
    }


def test_cli_commands_accept_table_inputs(spark, tiny, tmp_path):
    assert (
        main(
            [
                "publish",
                f"{tiny}/predictions.parquet",
                f"{tiny}/reviewed_images.parquet",
                f"{tmp_path}/store",
            ]
        )
        == 0
    )
    assert main(["report", "health", f"{tmp_path}/store"]) == 0
    assert main(["stream", "intake", tiny, f"{tmp_path}/intake"]) == 0
    assert (tmp_path / "intake/commits").is_dir()
    assert main(["query", "preview_head", tiny, "--output", f"{tmp_path}/head"]) == 0
    assert spark.read.parquet(f"{tmp_path}/head").count() == 5
