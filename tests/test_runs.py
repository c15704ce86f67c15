"""Tests for run publishing, serving, and the learning rate and early stopping rules applied to training logs."""

import json
import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from lesionlake.jobs.publishing import publish
from lesionlake.jobs.serving import ServedRun, load_current_run
from lesionlake.learning.schedule import PATIENCE, ReduceLROnPlateau, best_epoch
from lesionlake.operators import history
from lesionlake.queries import runs
from lesionlake.sources.folder_bucket import FolderBucket
from lesionlake.sources.model_store import ModelStore
from tests.compare import assert_same_rows
from tests.samples import (
    read_bucket_files,
    day,
    make_dataframe,
    write_files,
    write_dataset,
)

PAIRS_SCHEMA = "run_id string, label int, prediction int, scored_at timestamp"
OUTCOMES = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]
CLASSES = ["nevus", "it's", "wart", "never seen"]


def make_scored_pairs(spark, *run_ids: str):
    return make_dataframe(
        spark,
        [
            (run_id, *pair, day(i))
            for i, run_id in enumerate(run_ids)
            for pair in OUTCOMES
        ],
        PAIRS_SCHEMA,
    )


def test_published_reports_contain_all_fields_and_match_mllib(spark, bucket):
    publish(make_scored_pairs(spark, "z", "a"), CLASSES, ModelStore(bucket))
    stored_files = read_bucket_files(bucket)
    assert stored_files["models/latest.txt"] == b"a\n"
    assert json.loads(stored_files["models/z/class_mapping.json"]) == {
        name: index for index, name in enumerate(CLASSES)
    }

    metrics = json.loads(stored_files["models/a/metrics.json"])
    assert metrics["class_labels"] == CLASSES
    assert metrics["confusion_matrix"] == [
        [2, 1, 0, 0],
        [1, 1, 0, 0],
        [0, 1, 0, 0],
        [0, 0, 0, 0],
    ]
    per_class = {
        "precision": [2 / 3, 1 / 3, 0, 0],
        "recall": [2 / 3, 0.5, 0, 0],
        "f1_score": [2 / 3, 0.4, 0, 0],
    }
    assert metrics["per_class_metrics"] == {**per_class, "support": [3, 2, 1, 0]}
    report = metrics["classification_report"]
    assert list(report) == [*CLASSES, "accuracy", "macro avg", "weighted avg"]
    assert (report["accuracy"], report["macro avg"]["precision"]) == (0.5, 0.25)
    assert report["it's"] == {
        "precision": 1 / 3,
        "recall": 0.5,
        "f1-score": 0.4,
        "support": 2,
    }

    outcomes_df = make_dataframe(spark, OUTCOMES, "label double, prediction double")
    mllib_names = {
        "accuracy": "accuracy",
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "f1_score": "f1",
    }
    for name, mllib_name in mllib_names.items():
        assert metrics[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
                outcomes_df
            )
        )


def test_failed_report_write_leaves_pointer_unchanged(spark, tmp_path):
    existing_files = {
        "models/latest.txt": b"earlier",
        "models/new/class_mapping.json/in the way": b"",
    }
    store = ModelStore(FolderBucket(spark, write_files(tmp_path, existing_files)))
    with pytest.raises(OSError, match="class_mapping"):
        publish(make_scored_pairs(spark, "new"), CLASSES, store)
    assert store.current_run_id() == "earlier"
    with pytest.raises(ValueError, match="cannot name a folder"):
        store.run_folder("../elsewhere")


def test_failed_reload_keeps_serving_previous_run(spark, bucket, caplog):
    store = ModelStore(bucket)
    served_run = ServedRun.from_store(store)
    assert_same_rows(served_run.health(), [(None, False, None, False)])
    assert "No run is loaded" in caplog.text

    publish(make_scored_pairs(spark, "old", "good"), CLASSES, store)
    served_run = served_run.reload(store)
    store.write_documents(
        make_dataframe(
            spark,
            [("half", "metrics", "{}")],
            "run_id string, document string, body string",
        )
    )
    store.point_to("half")
    assert_same_rows(served_run.reload(store).health(), [("good", True, "good", False)])
    assert [row.support for row in served_run.statistics().collect()] == [3, 2, 1, 0]
    assert load_current_run(spark, bucket.location).info().collect() == []

    store.point_to("old")
    assert served_run.reload(store).info().first().run_id == "old"


@pytest.mark.parametrize("body", [None, " ", "unknown"])
def test_invalid_pointer_does_not_fall_back_to_older_run(spark, tiny, tmp_path, body):
    folder = write_dataset(tmp_path, tiny, pointer_writes=[(-1, day(999), body)])
    assert_same_rows(
        runs.run_status(spark, folder), [(body and body.strip(), False, None, False)]
    )
    assert runs.model_stats(spark, folder).collect() == []


@pytest.mark.parametrize("epochs_per_block", [7, 1000])
def test_learning_rates_and_stopping_points_from_logs_match_live_training(
    spark, monkeypatch, epochs_per_block
):
    monkeypatch.setattr(history, "EPOCHS_PER_BLOCK", epochs_per_block)
    rng = random.Random(2)
    log_rows = []
    expected_rates = []
    expected_stops = []
    for run_id in map(str, range(80)):
        epochs = range(1, rng.randint(2, 31))
        losses = [
            rng.choice([1 - 7e-5 * epoch, 1 - 7e-5 * epoch, 1.0, math.nan])
            for epoch in epochs
        ]
        log_rows += [(run_id, epoch, loss) for epoch, loss in zip(epochs, losses)]
        expected_rates += [
            (run_id, epoch, ReduceLROnPlateau().rate_after(losses[: epoch - 1]))
            for epoch in epochs
        ]
        stop_epoch = next(
            (
                epoch
                for epoch in epochs
                if epoch - best_epoch(losses[:epoch]) >= PATIENCE
            ),
            None,
        )
        expected_stops.append(
            (run_id, stop_epoch, best_epoch(losses[:stop_epoch]) or None)
        )

    log_df = make_dataframe(
        spark, log_rows, "run_id string, epoch int, val_loss double"
    )
    assert_same_rows(
        history.compute_learning_rates(log_df).select(
            "run_id", "epoch", "learning_rate"
        ),
        expected_rates,
        tolerance=0,
    )
    assert_same_rows(
        history.find_stopping_points(log_df).select(
            "run_id", "stop_epoch", "best_epoch"
        ),
        expected_stops,
    )
