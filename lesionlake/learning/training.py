"""Train a classifier across all executors, validating and checkpointing it after every epoch.

Examples are hash-partitioned by id into shards of bounded size. In each epoch, every shard starts from the
same weights and runs gradient descent on its own examples, and Spark averages the results (iterative
parameter mixing; McDonald, Hall and Mann, 2010). An epoch is thus one job that uses every training example,
a failed task recomputes only its shard, and the result does not depend on the input's storage layout.

Examples have a unique ``example_id``, a ``target`` (the class index), a ``split`` and ``features``.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.scores import LOSS_CLIP, ROC_THRESHOLDS
from lesionlake.learning import descent
from lesionlake.learning.classifier import Classifier, feature_matrix
from lesionlake.learning.preparation import Normaliser
from lesionlake.learning.schedule import PATIENCE, ReduceLROnPlateau, best_epoch
from lesionlake.operators.splits import BATCH_SIZE, EPOCHS, SEED
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics, scratch_folder
from lesionlake.plans.tasks import sum_over_partitions
from lesionlake.sources.filesystem import list_child_names, qualify

log = logging.getLogger(__name__)

BEST_MODEL_FILE = "best.npz"
HISTORY_SCHEMA = (
    "epoch int, attempt int, learning_rate double, start_val_loss double, "
    "loss double, accuracy double, auc double, val_loss double, val_accuracy double, val_auc double"
)

# Returns augmented training examples for the given epochs, with an ``epoch`` column instead of ``split``.
ViewProvider = Callable[[Sequence[int]], DataFrame]


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. There is one shard per ``shard_rows`` examples: larger shards take more gradient steps
    per epoch, and smaller ones increase parallelism. ``n_views`` cycles through that many augmented views per image
    instead of generating one per epoch. ``max_classes`` limits the class count, as every task holds the output layer.
    """

    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    hidden_units: Sequence[int] = (256, 128)
    dropout: float = 0.2
    patience: int = PATIENCE
    plateau: ReduceLROnPlateau = ReduceLROnPlateau()
    seed: int = SEED
    n_views: int | None = None
    shard_rows: int = 2048
    max_classes: int = 10_000

    def __post_init__(self) -> None:
        counts = (
            self.epochs,
            self.batch_size,
            self.patience,
            self.shard_rows,
            self.n_views or 1,
        )
        if min(counts) < 1 or not 0 <= self.dropout < 1:
            raise ValueError(
                "Counts and sizes must be positive, and dropout from 0 to below 1"
            )

    def count_shards(self, n_examples: int) -> int:
        return math.ceil(n_examples / self.shard_rows)


class EvaluationMetrics(NamedTuple):
    loss: float
    accuracy: float
    auc: float


@dataclass(frozen=True)
class TrainingRun:
    """The classifier from the ``best_epoch``, and one ``HISTORY_SCHEMA`` record per completed epoch."""

    classifier: Classifier
    best_epoch: int
    records: Sequence[dict]
    n_training: int
    n_validation: int


def build_history_table(spark: SparkSession, run: TrainingRun | None) -> DataFrame:
    """Return a run's epoch records with ``is_best`` and the split sizes. Empty if ``run`` is ``None``."""
    schema = (
        f"{HISTORY_SCHEMA}, is_best boolean, n_training bigint, n_validation bigint"
    )
    if run is None:
        return spark.createDataFrame([], schema)
    split_sizes = {"n_training": run.n_training, "n_validation": run.n_validation}
    records = [
        {**record, "is_best": record["epoch"] == run.best_epoch, **split_sizes}
        for record in run.records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def collect_classes(classes_df: DataFrame, settings: TrainingSettings) -> list:
    """Collect a single-column DataFrame of distinct classes as a sorted list. Each becomes a network output."""
    class_names = sorted(row[0] for row in classes_df.take(settings.max_classes + 1))
    if len(class_names) > settings.max_classes:
        raise ValueError(
            f"There are more than {settings.max_classes} classes; raise max_classes if that is right"
        )
    return class_names


def _deal(examples_df: DataFrame, n_shards: int, *sort_cols: str) -> DataFrame:
    """Hash-partition the examples into one partition per ``shard``, each sorted deterministically."""
    shards = examples_df.repartition(n_shards, "example_id").sortWithinPartitions(
        *sort_cols, "example_id"
    )
    return shards.selectExpr("*", "spark_partition_id() AS shard")


def _compute_metric_sums(probabilities: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a shard's partial sums: loss, correct predictions, and positives and negatives per ROC threshold bucket."""
    is_target = np.arange(probabilities.shape[1]) == targets[:, None]
    loss = -np.log(probabilities[is_target].clip(LOSS_CLIP, 1 - LOSS_CLIP)).sum()
    n_buckets = ROC_THRESHOLDS - 1
    buckets = np.searchsorted(np.arange(1, n_buckets) / n_buckets, probabilities)
    counts = [
        np.bincount(buckets[mask], minlength=n_buckets)
        for mask in (is_target, ~is_target)
    ]
    return np.concatenate(
        [[loss, (probabilities.argmax(axis=1) == targets).sum()], *counts]
    )


def _finalize_metrics(sums: np.ndarray) -> EvaluationMetrics:
    positives, negatives = sums[2:].reshape(2, -1)
    u_statistic = positives @ (np.cumsum(negatives) - negatives / 2)
    return EvaluationMetrics(
        *(
            float(total / positives.sum())
            for total in (sums[0], sums[1], u_statistic / negatives.sum())
        )
    )


def measure(
    classifier: Classifier, shards: DataFrame, n_shards: int, *held_out_flags: bool
) -> list[EvaluationMetrics]:
    """Evaluate the classifier separately for each given value of ``held_out``."""

    def evaluate_shard(shard: pa.Table) -> np.ndarray:
        probabilities = classifier.probabilities(
            feature_matrix(shard["features"], classifier.n_inputs)
        )
        targets = shard["target"].to_numpy()
        masks = [shard["held_out"].to_numpy() == flag for flag in held_out_flags]
        return np.concatenate(
            [_compute_metric_sums(probabilities[mask], targets[mask]) for mask in masks]
        )

    return [
        _finalize_metrics(sums)
        for sums in sum_over_partitions(shards, n_shards, evaluate_shard).reshape(
            len(held_out_flags), -1
        )
    ]


def train_epoch(
    classifier: Classifier,
    shards: DataFrame,
    n_shards: int,
    epoch: int,
    learning_rate: float,
    settings: TrainingSettings,
) -> Classifier:
    """Train on every shard for one epoch and average the resulting parameters, weighted by shard size."""

    def train_shard(shard: pa.Table) -> np.ndarray:
        inputs = classifier.normaliser.apply(
            feature_matrix(shard["features"], classifier.n_inputs)
        )
        targets = shard["target"].to_numpy()
        rng = np.random.default_rng([settings.seed, epoch, len(shard)])
        weights = descent.run_sgd_epoch(
            classifier.layers,
            inputs,
            targets,
            learning_rate,
            settings.batch_size,
            settings.dropout,
            rng,
        )
        return len(shard) * np.append(weights, 1.0)

    def train_partition(partition: pa.Table) -> np.ndarray:
        return sum(
            train_shard(partition.filter(pc.field("shard") == shard_id))
            for shard_id in partition["shard"].unique()
        )

    weighted_sum = sum_over_partitions(
        shards.select("shard", "target", "features"), n_shards, train_partition
    )
    return replace(
        classifier,
        layers=descent.unflatten_layers(
            weighted_sum[:-1] / weighted_sum[-1], classifier.layers
        ),
    )


def _guaranteed_epochs(losses: Sequence[float], settings: TrainingSettings) -> range:
    """Return the upcoming epochs that will run even if the loss never improves. Empty once training is complete."""
    return range(
        len(losses) + 1,
        min(settings.epochs, best_epoch(losses) + settings.patience) + 1,
    )


class _AugmentedShards:
    """Generates and caches the shards of augmented examples for each epoch.

    Reading images is expensive, so views are generated for several epochs at once, but only those guaranteed to run.
    They are written partitioned by epoch, with one Parquet row group per shard so that scans never split a shard.
    """

    def __init__(self, views: ViewProvider, n_shards: int, n_views: int):
        self._views = views
        self._n_shards = n_shards
        self._n_views = n_views
        self._made: dict[int, DataFrame] = {}

    def for_first_of(self, guaranteed_epochs: range) -> DataFrame:
        view_ids = [(epoch - 1) % self._n_views + 1 for epoch in guaranteed_epochs]
        if view_ids[0] not in self._made:
            missing_ids = sorted(set(view_ids).difference(self._made))
            shards = _deal(self._views(missing_ids), self._n_shards, "epoch")
            folder = scratch_folder(shards.sparkSession, "views")
            shards.write.partitionBy("epoch").option(
                "parquet.block.size", 1 << 30
            ).parquet(folder)
            reader = shards.sparkSession.read.schema(shards.drop("epoch").schema)
            self._made |= {
                view_id: reader.parquet(f"{folder}/epoch={view_id}")
                for view_id in missing_ids
            }
        return self._made[view_ids[0]]


def _epoch_checkpoint_path(model_folder: str, epoch: int) -> str:
    return f"{model_folder}/epochs/{epoch:06d}.npz"


def _restore_or_init_classifier(
    training_df: DataFrame,
    n_features: int,
    classes: Sequence[str | int],
    model_folder: str,
    settings: TrainingSettings,
) -> Classifier:
    """Load the latest epoch checkpoint in ``model_folder``, or initialise a new classifier if there is none."""
    checkpoint_files = [
        name
        for name in list_child_names(f"{model_folder}/epochs")
        if name.endswith(".npz")
    ]
    if not checkpoint_files:
        layers = descent.init_layers(
            [n_features, *settings.hidden_units, len(classes)], settings.seed
        )
        return Classifier(
            Normaliser.fit(training_df, n_features), layers, classes, {"history": []}
        )
    restored = Classifier.load(
        training_df.sparkSession, f"{model_folder}/epochs/{checkpoint_files[-1]}"
    )
    if list(restored.classes) != list(classes) or restored.n_inputs != n_features:
        raise ValueError(f"{model_folder} holds a run with other classes or features")
    return restored


def fit_classifier(
    examples_df: DataFrame,
    classes: Sequence[str | int],
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    views: ViewProvider | None = None,
) -> TrainingRun | None:
    """Train until early stopping or the epoch limit, and save the classifier from the best epoch.

    Weights, history and early stopping state are checkpointed to ``model_folder`` after each epoch, and training
    resumes from the latest checkpoint if there is one. If given, ``views`` replace the training examples during
    gradient descent. Returns ``None`` if there are no validation examples or fewer than two training classes.
    """
    spark = examples_df.sparkSession
    model_folder = qualify(spark, model_folder)
    examples_df, stats = checkpoint_with_metrics(
        examples_df.selectExpr(
            "example_id", "target", "split = 'validation' AS held_out", "features"
        ),
        n_training="count_if(NOT held_out)",
        n_validation="count_if(held_out)",
        varied="min(IF(held_out, NULL, target)) < max(IF(held_out, NULL, target))",
        width="max(size(features))",
    )
    if not (stats["n_validation"] and stats["varied"]):
        log.warning(
            "Not training: it takes validation examples and at least two classes among the others"
        )
        return None

    n_shards = settings.count_shards(stats["n_training"] + stats["n_validation"])
    shards = checkpoint(_deal(examples_df, n_shards).drop("example_id"))
    training_df = shards.filter("NOT held_out")
    augmented_shards = (
        _AugmentedShards(views, n_shards, settings.n_views or settings.epochs)
        if views
        else None
    )
    classifier = _restore_or_init_classifier(
        training_df, stats["width"], classes, model_folder, settings
    )

    def train_next_epoch(
        initial_classifier: Classifier, guaranteed_epochs: range, learning_rate: float
    ) -> Classifier:
        epoch_shards = (
            augmented_shards.for_first_of(guaranteed_epochs)
            if augmented_shards
            else training_df
        )
        return train_epoch(
            initial_classifier,
            epoch_shards,
            n_shards,
            guaranteed_epochs[0],
            learning_rate,
            settings,
        )

    records = list(classifier.notes["history"])
    lookahead_results = []
    losses = [record["val_loss"] for record in records]
    attempt = records[-1]["attempt"] + 1 if records else 1
    (val_metrics,) = measure(classifier, shards.filter("held_out"), n_shards, True)
    while upcoming_epochs := _guaranteed_epochs(losses, settings):
        epoch, learning_rate = upcoming_epochs[0], settings.plateau.rate_after(losses)
        record = {
            "epoch": epoch,
            "attempt": attempt,
            "learning_rate": learning_rate,
            "start_val_loss": val_metrics.loss,
        }
        classifier = (
            lookahead_results[0]
            if lookahead_results
            else train_next_epoch(classifier, upcoming_epochs, learning_rate)
        )
        actions = [partial(measure, classifier, shards, n_shards, False, True)]
        # Run the next epoch concurrently if this validation cannot trigger early stopping or change the learning rate.
        if (
            len(upcoming_epochs) > 1
            and settings.plateau.rate_after([*losses, math.inf]) == learning_rate
        ):
            actions.append(
                partial(
                    train_next_epoch, classifier, upcoming_epochs[1:], learning_rate
                )
            )
        (train_metrics, val_metrics), *lookahead_results = run_concurrently(
            spark, *actions
        )

        record |= train_metrics._asdict() | {
            f"val_{name}": value for name, value in val_metrics._asdict().items()
        }
        records.append(record)
        losses.append(val_metrics.loss)
        state = {
            "history": records,
            "best_epoch": best_epoch(losses),
            "settings": asdict(settings),
        }
        replace(classifier, notes=state).save(
            spark, _epoch_checkpoint_path(model_folder, epoch)
        )
        log.info("Finished an epoch: %s", record)

    if not best_epoch(losses):
        raise FloatingPointError("No epoch had a finite validation loss")
    best_classifier = Classifier.load(
        spark, _epoch_checkpoint_path(model_folder, best_epoch(losses))
    )
    best_classifier.save(spark, f"{model_folder}/{BEST_MODEL_FILE}")
    return TrainingRun(
        best_classifier,
        best_epoch(losses),
        records,
        stats["n_training"],
        stats["n_validation"],
    )
