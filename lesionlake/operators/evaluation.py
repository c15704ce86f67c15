"""Evaluate predictions from multiple runs against ground truth labels.

Predictions have ``run_id``, ``image_id`` and ``probabilities``; the ground truth has one ``label`` per ``image_id``.
Most functions take the output of ``get_valid_pairs``. All pre-aggregate before shuffling, so they tolerate
arbitrary skew across runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.functions import scores
from lesionlake.functions.expressions import literal, named_columns
from lesionlake.operators.cleaning import UNKNOWN
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint

ACCURACY = "avg(double(prediction = label))"
LOG_LOSS = f"avg({scores.cross_entropy('probabilities', 'label')})"


def validate_predictions(
    predictions: DataFrame, ground_truth: DataFrame, n_classes: int
) -> DataFrame:
    """Return every prediction with its ``label``, ``prediction``, ``confidence`` and ``status``.

    The status is ``bad_scores``, ``no_truth`` or ``bad_label`` for rows that cannot be evaluated, otherwise
    ``right`` or ``wrong``.
    """
    has_valid_scores = scores.are_probabilities("probabilities", n_classes)
    classified = predictions.selectExpr(
        "run_id",
        "image_id",
        f"IF({has_valid_scores}, {scores.argmax('probabilities')}, NULL) AS prediction",
        f"IF({has_valid_scores}, {scores.confidence('probabilities')}, NULL) AS confidence",
    )
    status = f"""CASE WHEN prediction IS NULL THEN 'bad_scores' WHEN label IS NULL THEN 'no_truth'
                      WHEN label NOT BETWEEN 0 AND {n_classes - 1} THEN 'bad_label'
                      WHEN prediction = label THEN 'right' ELSE 'wrong' END"""
    joined = lookup_join(classified, ground_truth, "image_id")
    return joined.selectExpr(
        "run_id", "image_id", "label", "prediction", "confidence", f"{status} AS status"
    )


def get_valid_pairs(
    predictions: DataFrame, ground_truth: DataFrame, n_classes: int
) -> DataFrame:
    """Return the predictions that can be evaluated, with ``prediction``, ``confidence`` and the ground truth columns.

    Duplicates are retained. ``predictions`` may be a streaming DataFrame.
    """
    classified = predictions.filter(
        scores.are_probabilities("probabilities", n_classes)
    ).selectExpr(
        "*",
        f"{scores.argmax('probabilities')} AS prediction",
        f"{scores.confidence('probabilities')} AS confidence",
    )
    return lookup_join(
        classified,
        ground_truth.filter(f"label BETWEEN 0 AND {n_classes - 1}"),
        "image_id",
        "inner",
    )


def mean_loss(pairs: DataFrame) -> DataFrame:
    """Compute the mean cross-entropy loss for each run."""
    return pairs.groupBy("run_id").agg(
        *named_columns(n_samples="count(*)", log_loss=LOG_LOSS)
    )


def accuracy_by_confidence(pairs: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute each run's accuracy in equal-width confidence bins."""
    confidence_bin = named_columns(
        band=f"int(least(floor(confidence * {n_bins}), {n_bins - 1}))"
    )
    metrics = named_columns(
        n_samples="count(*)", mean_confidence="avg(confidence)", accuracy=ACCURACY
    )
    return pairs.groupBy("run_id", *confidence_bin).agg(*metrics)


def accuracy_by_attribute(pairs: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute each run's accuracy for every value of each attribute column, treating nulls as ``unknown``."""
    stack_args = ", ".join(
        f"{literal(name)}, coalesce({name}, {literal(UNKNOWN)})" for name in attributes
    )
    return (
        pairs.selectExpr(
            "run_id",
            "label",
            "prediction",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
        )
        .groupBy("run_id", "attribute", "value")
        .agg(
            *named_columns(
                n_samples="count(*)",
                n_right="count_if(prediction = label)",
                accuracy=ACCURACY,
            )
        )
    )


def most_confident_errors(pairs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each run's ``top_n`` most confident misclassifications, deduplicated by image."""
    most_confident = named_columns(
        prediction="min_by(prediction, struct(-confidence, prediction))",
        confidence="max(confidence)",
    )
    errors = (
        pairs.filter("prediction != label")
        .groupBy("run_id", "image_id", "label")
        .agg(*most_confident)
    )
    # Spark also applies the row_number limit before the shuffle, so each task sends only its top rows per run.
    rank = "row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, image_id)"
    return errors.selectExpr("run_id", f"{rank} AS place", "* EXCEPT (run_id)").filter(
        f"place <= {top_n}"
    )


def compare_with_largest_run(pairs: DataFrame) -> DataFrame:
    """Count the fixes and regressions of every other run on shared images, using the run with the most pairs as baseline.

    An image counts as correct for a run only if all of the run's predictions for it are correct.
    """
    image_results = checkpoint(
        pairs.groupBy("run_id", "image_id").agg(
            *named_columns(n_pairs="count(*)", is_right="bool_and(prediction = label)")
        )
    )
    run_sizes = image_results.groupBy("run_id").agg(
        *named_columns(n_pairs="sum(n_pairs)")
    )
    baseline_id = literal(
        run_sizes.selectExpr("min_by(run_id, struct(-n_pairs, run_id))").first()[0]
    )
    baseline_results = image_results.filter(f"run_id = {baseline_id}").selectExpr(
        "image_id", "is_right AS was_right"
    )
    return (
        lookup_join(
            image_results.filter(f"run_id != {baseline_id}"),
            baseline_results,
            "image_id",
        )
        .groupBy("run_id", *named_columns(baseline_run=baseline_id))
        .agg(
            *named_columns(
                n_shared="count(was_right)",
                n_both_right="count_if(is_right AND was_right)",
                n_fixed="count_if(is_right AND NOT was_right)",
                n_broken="count_if(NOT is_right AND was_right)",
                n_both_wrong="count_if(NOT is_right AND NOT was_right)",
            )
        )
    )
