"""Queries that evaluate each run's predictions against the reviewed ground truth labels."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.operators import class_metrics, curves, evaluation
from lesionlake.operators.cleaning import get_valid_records
from lesionlake.queries.inputs import (
    CLASS_NAMES,
    N_CLASSES,
    feed,
    read_evaluation_pairs,
)
from lesionlake.queries.metadata import KEPT_SQL
from lesionlake.sources.tables import read_table

SUBGROUPS = ("sex", "localization")

_SCORED_PREDICTIONS_SQL = """
SELECT *, coalesce(len(probabilities) = 7 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 7, false) AS good,
       if(good, list_position(probabilities, list_max(probabilities)) - 1, NULL)::INT AS prediction,
       if(good, list_max(probabilities), NULL)::DOUBLE AS confidence
FROM predictions LEFT JOIN reviewed_images USING (image_id)"""
PAIRS_SQL = f"FROM ({_SCORED_PREDICTIONS_SQL}) WHERE good AND label BETWEEN 0 AND 6"
LOSS_SQL = "avg(-ln(least(greatest(probabilities[label + 1]::DOUBLE, 1e-7), 1 - 1e-7)))"
_CELLS_SQL = f"""
SELECT run_id, label, unnest(range(7))::INT AS class_index, unnest(probabilities)::DOUBLE AS p FROM ({PAIRS_SQL})"""
_PER_CLASS_SQL = f"""
SELECT run_id, k, count(*) FILTER (label = k) AS support, count(*) FILTER (label = k AND prediction = k) AS hits,
       coalesce(hits / nullif(count(*) FILTER (prediction = k), 0), 0) AS p,
       coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
FROM (SELECT run_id, label, prediction, unnest(range(7)) AS k FROM ({PAIRS_SQL})) GROUP BY run_id, k"""


def _read_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviewed_images")


def _compute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return class_metrics.compute_run_metrics(
        class_metrics.count_confusion_cells(read_evaluation_pairs(spark, folder)),
        N_CLASSES,
    )


def join_predictions_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Join predictions to the ground truth, with a status that flags rows that cannot be evaluated."""
    return evaluation.validate_predictions(
        read_table(spark, folder, "predictions"),
        _read_ground_truth(spark, folder),
        N_CLASSES,
    )


PREDICTIONS_WITH_TRUTH_SQL = f"""
SELECT run_id, image_id, label, prediction, confidence,
       CASE WHEN NOT good THEN 'bad_scores' WHEN label IS NULL THEN 'no_truth'
            WHEN label < 0 OR label > 6 THEN 'bad_label' WHEN prediction = label THEN 'right' ELSE 'wrong' END AS status
FROM ({_SCORED_PREDICTIONS_SQL})"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's confusion matrix, with one row per (label, prediction) cell."""
    cell_counts = class_metrics.count_confusion_cells(
        read_evaluation_pairs(spark, folder)
    )
    return class_metrics.explode_confusion_matrices(
        class_metrics.build_confusion_matrices(cell_counts, N_CLASSES)
    )


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, (cell // 7)::INT AS label, (cell % 7)::INT AS prediction, count(*) FILTER (own = cell) AS n_samples
FROM (SELECT run_id, label * 7 + prediction AS own, unnest(range(49)) AS cell FROM ({PAIRS_SQL}))
GROUP BY run_id, cell"""


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each run."""
    return _compute_metrics(spark, folder).selectExpr(
        "run_id", "n_samples", "accuracy", *class_metrics.MEASURES
    )


WEIGHTED_METRICS_SQL = f"""
SELECT run_id, sum(support)::BIGINT AS n_samples, sum(hits) / n_samples AS accuracy,
       sum(p * support) / n_samples AS precision, sum(r * support) / n_samples AS recall,
       sum(f * support) / n_samples AS f1_score
FROM ({_PER_CLASS_SQL}) GROUP BY run_id"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return class_metrics.build_classification_report(
        _compute_metrics(spark, folder), CLASS_NAMES
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS ({_PER_CLASS_SQL}), runs AS ({WEIGHTED_METRICS_SQL})
SELECT run_id, k::VARCHAR AS entry, p AS precision, r AS recall, f AS f1_score, support FROM classes
UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', runs.precision, recall, f1_score, n_samples FROM runs
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, n_samples FROM runs"""


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's cross-entropy loss, the metric monitored during training."""
    return evaluation.mean_loss(read_evaluation_pairs(spark, folder))


LOG_LOSS_SQL = f"SELECT run_id, count(*) AS n_samples, {LOSS_SQL} AS log_loss FROM ({PAIRS_SQL}) GROUP BY run_id"


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's micro-averaged ROC AUC at the same 200 thresholds used in training."""
    return curves.compute_pooled_auc(read_evaluation_pairs(spark, folder))


ROC_AUC_SQL = f"""
WITH points AS (
    SELECT run_id, t, count(*) FILTER (label = class_index) AS n_samples,
           avg((p > t)::INT) FILTER (label = class_index) AS y, avg((p > t)::INT) FILTER (label <> class_index) AS x
    FROM (SELECT *, unnest([-1e-7] || [i / 199 FOR i IN range(1, 199)] || [1 + 1e-7]) AS t FROM ({_CELLS_SQL}))
    GROUP BY run_id, t)
SELECT run_id, n_samples, sum(area) AS auc
FROM (SELECT *, (lag(x) OVER w - x) * (lag(y) OVER w + y) / 2 AS area FROM points
      WINDOW w AS (PARTITION BY run_id ORDER BY t))
GROUP BY ALL"""


def class_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class, since the micro-average hides performance on rare diagnoses."""
    return curves.compute_auc_per_class(read_evaluation_pairs(spark, folder))


CLASS_ROC_AUC_SQL = f"""
SELECT run_id, class_index, count(*) FILTER (label = class_index) AS n_positive, count(*) - n_positive AS n_negative,
       (sum(mid_rank) FILTER (label = class_index) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM ({_CELLS_SQL})
      WINDOW w AS (PARTITION BY run_id, class_index ORDER BY p))
GROUP BY run_id, class_index"""


def metrics_by_subgroup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's accuracy by sex and by body site, using the cleaned metadata."""
    ground_truth = _read_ground_truth(spark, folder).join(
        get_valid_records(feed(spark, folder), ["image_id", *SUBGROUPS]),
        "image_id",
        "left",
    )
    enriched_pairs = evaluation.get_valid_pairs(
        read_table(spark, folder, "predictions"), ground_truth, N_CLASSES
    )
    return evaluation.accuracy_by_attribute(enriched_pairs, SUBGROUPS)


METRICS_BY_SUBGROUP_SQL = f"""
SELECT run_id, attribute, coalesce(found, 'unknown') AS value, count(*) AS n_samples,
       count(*) FILTER (prediction = label) AS n_right, n_right / n_samples AS accuracy
FROM (SELECT *, unnest(['sex', 'localization']) AS attribute, unnest([sex, localization]) AS found
      FROM ({PAIRS_SQL}) LEFT JOIN ({KEPT_SQL}) USING (image_id))
GROUP BY run_id, attribute, value"""


def confident_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's ten highest-confidence misclassified images for review."""
    return evaluation.most_confident_errors(read_evaluation_pairs(spark, folder))


CONFIDENT_ERRORS_SQL = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, image_id))::INT AS place,
       image_id, label, prediction, confidence
FROM (FROM ({PAIRS_SQL}) WHERE prediction <> label
      QUALIFY row_number() OVER (PARTITION BY run_id, image_id ORDER BY confidence DESC, prediction) = 1)
QUALIFY place <= 10"""


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's accuracy in ten equal-width confidence bins."""
    return evaluation.accuracy_by_confidence(read_evaluation_pairs(spark, folder))


CONFIDENCE_BANDS_SQL = f"""
SELECT run_id, least(floor(confidence * 10), 9)::INT AS band, count(*) AS n_samples,
       avg(confidence) AS mean_confidence, avg((prediction = label)::INT) AS accuracy
FROM ({PAIRS_SQL}) GROUP BY ALL"""


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's fixes and regressions against the run with the most valid predictions, on images both scored."""
    return evaluation.compare_with_largest_run(read_evaluation_pairs(spark, folder))


COMPARE_RUNS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
verdicts AS (
    SELECT run_id, image_id, bool_and(prediction = label) AS ok,
           (SELECT run_id FROM pairs GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1) AS baseline_run
    FROM pairs GROUP BY run_id, image_id)
SELECT c.run_id, c.baseline_run, count(b.ok) AS n_shared, count(*) FILTER (c.ok AND b.ok) AS n_both_right,
       count(*) FILTER (c.ok > b.ok) AS n_fixed, count(*) FILTER (c.ok < b.ok) AS n_broken,
       count(*) FILTER (NOT (c.ok OR b.ok)) AS n_both_wrong
FROM verdicts c LEFT JOIN verdicts b ON b.run_id = c.baseline_run AND b.image_id = c.image_id
WHERE c.run_id <> c.baseline_run GROUP BY ALL"""
