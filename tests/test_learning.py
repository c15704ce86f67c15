"""Tests for classifier training, early stopping, resuming, reloading and metric parity with evaluation operators."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lesionlake.functions.expressions import array
from lesionlake.learning import descent
from lesionlake.learning.classifier import Classifier
from lesionlake.learning.network import load_layers
from lesionlake.learning.preparation import Normaliser
from lesionlake.learning.training import (
    BEST_MODEL_FILE,
    TrainingSettings,
    fit_classifier,
)
from lesionlake.operators import curves, evaluation
from lesionlake.queries import models
from tests.compare import assert_same_rows, run_duckdb_query
from tests.plain_pictures import ReferenceNetwork
from tests.samples import make_dataframe

EXAMPLES_SCHEMA = "example_id string, target int, split string, features array<double>"
CLASSES = ["a", "b", "c"]
FAST_SETTINGS = TrainingSettings(epochs=4, hidden_units=(16, 8), shard_rows=500)


def make_clusters(n_rows: int, validation_shift: int = 0) -> list[tuple]:
    """Generate three well-separated Gaussian clusters. Use `validation_shift` to mislabel the validation rows."""
    noise = np.random.default_rng(5).normal(size=(n_rows, 3))
    return [
        (
            f"e{n}",
            (n + validation_shift * (n < 60)) % 3,
            "validation" if n < 60 else "training",
            point.tolist(),
        )
        for n, point in enumerate(noise + 4 * np.eye(3)[np.arange(n_rows) % 3])
    ]


def majority_class_fraction(labels: list) -> float:
    return max(Counter(labels).values()) / len(labels)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = descent.init_layers([3, 5, 4, 3], seed=1)
    weights = descent.flatten_layers(layers) + rng.normal(
        0, 0.1, descent.flatten_layers(layers).size
    )
    inputs = rng.normal(size=(6, 3))
    targets = np.array([0, 1, 2, 2, 1, 0])

    def compute_loss(params: np.ndarray) -> float:
        classifier = Classifier(
            Normaliser(np.zeros(3), np.ones(3)),
            descent.unflatten_layers(params, layers),
            CLASSES,
        )
        return -np.log(classifier.probabilities(inputs)[np.arange(6), targets]).mean()

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(weights.size)
    ]
    gradient = descent.compute_gradient(
        descent.unflatten_layers(weights, layers), inputs, targets, 0, rng
    )
    assert gradient == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("n_examples", [1, 5_000, 10**6, 10**10])
def test_count_shards_returns_minimum_needed_for_shard_size(n_examples):
    n_shards = TrainingSettings(shard_rows=700).count_shards(n_examples)
    assert 700 * (n_shards - 1) < n_examples <= 700 * n_shards


def test_resumed_run_on_reordered_rows_matches_uninterrupted_run(spark, tmp_path):
    rows = make_clusters(1200)
    assert FAST_SETTINGS.count_shards(len(rows)) > 1
    baseline = fit_classifier(
        make_dataframe(spark, rows, EXAMPLES_SCHEMA),
        CLASSES,
        f"{tmp_path}/unbroken",
        FAST_SETTINGS,
    )
    reordered_df = make_dataframe(spark, rows[::-1], EXAMPLES_SCHEMA).repartition(5)
    fit_classifier(
        reordered_df, CLASSES, f"{tmp_path}/resumed", replace(FAST_SETTINGS, epochs=2)
    )
    resumed = fit_classifier(
        reordered_df, CLASSES, f"{tmp_path}/resumed", FAST_SETTINGS
    )

    assert [record["attempt"] for record in resumed.records] == [1, 1, 2, 2]
    for record, expected in zip(resumed.records, baseline.records, strict=True):
        assert {**record, "attempt": 1} == pytest.approx(expected)
    with pytest.raises(ValueError, match="other classes"):
        fit_classifier(
            reordered_df, ["x", "y", "z"], f"{tmp_path}/resumed", FAST_SETTINGS
        )

    validation_df = resumed.classifier.transform(
        reordered_df.filter("split = 'validation'")
    )
    predictions_df = validation_df.selectExpr(
        "'run' AS run_id", "target AS label", "probabilities"
    )
    best = resumed.records[resumed.best_epoch - 1]
    assert evaluation.mean_loss(predictions_df).first().log_loss == pytest.approx(
        best["val_loss"]
    )
    assert curves.compute_pooled_auc(predictions_df).first().auc == pytest.approx(
        best["val_auc"]
    )


def test_plateau_reduces_learning_rate_stops_early_and_keeps_best_weights_across_restart(
    spark, tmp_path
):
    mislabelled_df = make_dataframe(
        spark, make_clusters(400, validation_shift=1), EXAMPLES_SCHEMA
    )
    first_run = fit_classifier(
        mislabelled_df, CLASSES, f"{tmp_path}/run", TrainingSettings(epochs=1)
    )
    resumed = fit_classifier(mislabelled_df, CLASSES, f"{tmp_path}/run")
    assert resumed.best_epoch == 1
    assert [record["learning_rate"] for record in resumed.records] == pytest.approx(
        [1e-3] * 4 + [2e-4] * 2
    )
    best_model = Classifier.load(spark, f"{tmp_path}/run/{BEST_MODEL_FILE}")
    assert np.array_equal(
        descent.flatten_layers(best_model.layers),
        descent.flatten_layers(first_run.classifier.layers),
    )

    # Validation rows control early stopping but are never used to fit the weights.
    baseline_df = make_dataframe(spark, make_clusters(400), EXAMPLES_SCHEMA)
    baseline = fit_classifier(
        baseline_df, CLASSES, f"{tmp_path}/honest", TrainingSettings(epochs=1)
    )
    assert np.array_equal(
        descent.flatten_layers(baseline.classifier.layers),
        descent.flatten_layers(best_model.layers),
    )


@pytest.mark.parametrize(
    ("n_views", "expected"), [(None, [[1, 2, 3, 4, 5], [6]]), (2, [[1, 2]])]
)
def test_views_are_generated_once_and_only_for_executed_epochs(
    spark, tmp_path, n_views, expected
):
    mislabelled_df = make_dataframe(
        spark, make_clusters(400, validation_shift=1), EXAMPLES_SCHEMA
    )
    requested_epochs = []

    def make_views(epochs):
        requested_epochs.append(list(epochs))
        return mislabelled_df.filter("split = 'training'").selectExpr(
            "*", f"explode({array(epochs)}) AS epoch"
        )

    run = fit_classifier(
        mislabelled_df,
        CLASSES,
        str(tmp_path),
        TrainingSettings(n_views=n_views),
        make_views,
    )
    assert (len(run.records), requested_epochs) == (6, expected)


def test_training_on_stored_views_is_independent_of_scan_partitioning(
    spark, tmp_path, settings
):
    examples_df = make_dataframe(spark, make_clusters(1200), EXAMPLES_SCHEMA)
    training_settings = replace(FAST_SETTINGS, epochs=2)

    def make_identity_views(epochs):
        return examples_df.filter("split = 'training'").selectExpr(
            "*", f"explode({array(epochs)}) AS epoch"
        )

    settings({"spark.sql.files.minPartitionNum": "1"})
    runs = [
        fit_classifier(
            examples_df,
            CLASSES,
            f"{tmp_path}/{bool(view_fn)}",
            training_settings,
            view_fn,
        )
        for view_fn in (None, make_identity_views)
    ]
    assert runs[1].records[-1] == pytest.approx(runs[0].records[-1])


@pytest.mark.parametrize(
    "kept", ["split = 'training'", "split = 'validation' OR target = 0", "false"]
)
def test_training_requires_validation_rows_and_at_least_two_classes(
    spark, tmp_path, kept
):
    assert (
        fit_classifier(
            make_dataframe(spark, make_clusters(90), EXAMPLES_SCHEMA).filter(kept),
            CLASSES,
            str(tmp_path),
        )
        is None
    )
    assert list(tmp_path.iterdir()) == []


def test_head_beats_majority_class_baseline_and_resumes_consistently(spark, small):
    history = sorted(models.train_head(spark, small).collect())
    assert [row.epoch for row in history] == list(range(1, len(history) + 1))
    (best,) = (row for row in history if row.is_best)
    assert best == min(history, key=lambda row: row.val_loss)
    assert len(history) == min(15, best.epoch + 5)

    resumed = sorted(models.resume_training(spark, small).collect())
    assert [row.attempt for row in resumed] == [1] * 3 + [2] * (len(history) - 3)
    assert [row.val_loss for row in resumed] == pytest.approx(
        [row.val_loss for row in history]
    )
    assert [row.start_val_loss for row in resumed[1:]] == pytest.approx(
        [row.val_loss for row in resumed[:-1]]
    )
    assert best.val_loss < resumed[0].start_val_loss / 2

    predictions = models.save_reload_model(spark, small).collect()
    expected_splits = run_duckdb_query(
        small,
        f"SELECT DISTINCT image_id, split FROM ({models.STANDARDIZE_FEATURES_SQL})",
    )
    assert_same_rows(
        [(row.image_id, row.split) for row in predictions], expected_splits
    )
    for row in predictions:
        assert (row.prediction, row.confidence) == (
            row.reloaded_prediction,
            row.reloaded_confidence,
        )
    validation_rows = [row for row in predictions if row.split == "validation"]
    assert np.mean(
        [row.prediction == row.label for row in validation_rows]
    ) == pytest.approx(best.val_accuracy)
    assert best.n_validation == len(validation_rows)
    assert (
        best.val_accuracy
        >= majority_class_fraction([row.label for row in validation_rows]) + 0.2
    )


def test_saved_head_predictions_match_reference(spark, awkward):
    network, expected = ReferenceNetwork(awkward), []
    sql = f"SELECT image_id, list(value ORDER BY channel) AS features FROM ({models.GLOBAL_AVG_POOL_SQL}) GROUP BY ALL"
    for row in run_duckdb_query(awkward, sql).to_pylist():
        scores = network.probabilities(np.array(row["features"])).tolist()
        expected += [
            (row["image_id"], k, score, k == scores.index(max(scores)))
            for k, score in enumerate(scores)
        ]
    assert_same_rows(models.predict_batch(spark, awkward), expected)


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (("other", 2, 1, [1.0, 1.0], [0.0]), "needs one layer"),
        (("second", 2, 1, [1.0], [0.0]), "do not match"),
        (("second", 2, 1, [1.0, 1.0], []), "do not match"),
        (("second", 2, 1, [1.0, None], [0.0]), "not finite"),
        (("second", 1, 1, [1.0], [0.0]), "takes 1 inputs, but gets 2"),
    ],
)
def test_load_layers_rejects_missing_and_malformed_layers(spark, second, complaint):
    weights_df = make_dataframe(
        spark, [("first", 1, 2, [1.0, 2.0], [0.0, 0.0]), second], "network_weights"
    )
    with pytest.raises(ValueError, match=complaint):
        load_layers(weights_df, ["first", "second"])
