"""Queries on training runs: epoch logs, stored reports and the current-run pointer."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.expressions import literal
from lesionlake.jobs.publishing import publish
from lesionlake.jobs.serving import ServedRun
from lesionlake.operators import history, runs
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.queries.evaluation import (
    CONFUSION_MATRIX_SQL,
    PAIRS_SQL,
    WEIGHTED_METRICS_SQL,
)
from lesionlake.queries.inputs import CLASS_NAMES, empty_store, read_evaluation_pairs
from lesionlake.sources.model_store import (
    documents_of,
    resolve_latest_pointer,
    extract_run_documents,
)
from lesionlake.sources.tables import read_table

RUNS_SQL = r"""
SELECT *, metrics IS NOT NULL AND mapping IS NOT NULL AS loadable, if(loadable, stored_at, NULL) AS ready_at,
       (metrics ->> 'accuracy')::DOUBLE AS accuracy, (metrics ->> 'precision')::DOUBLE AS precision,
       (metrics ->> 'recall')::DOUBLE AS recall, (metrics ->> 'f1_score')::DOUBLE AS f1_score,
       (metrics -> 'class_labels')::VARCHAR[] AS labels,
       list_sum([0] || (metrics -> '$.per_class_metrics.support')::BIGINT[])::BIGINT AS total_samples_evaluated
FROM (SELECT run_id, max(valid) FILTER (name = 'metrics.json') AS metrics,
             max(valid) FILTER (name = 'class_mapping.json') AS mapping,
             max(valid) FILTER (name = 'metadata_summary.json') AS summary, list(name) AS names,
             max(modified_at) FILTER (name <> 'metadata_summary.json') AS stored_at
      FROM (SELECT *, split_part(object_key, '/', 2) AS run_id, split_part(object_key, '/', 3) AS name,
                   CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS valid
            FROM model_objects
            WHERE regexp_full_match(object_key, 'models/[^/]+/(metrics|class_mapping|metadata_summary)\.json'))
      GROUP BY run_id)"""
_REQUESTS_SQL = r"""
SELECT *, regexp_replace(body, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS requested_run
FROM pointer_writes"""
_POINTER_SQL = f"(SELECT requested_run FROM ({_REQUESTS_SQL}) ORDER BY written_at DESC, version_id DESC LIMIT 1)"
_CURRENT_SQL = f"FROM ({RUNS_SQL}) WHERE loadable AND run_id = {_POINTER_SQL}"
_EPOCHS_SQL = """
SELECT run_id, epoch, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
FROM (FROM epoch_log QUALIFY log_id = max(log_id) OVER (PARTITION BY run_id, epoch)) WHERE val_loss IS NOT NULL"""


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return extract_run_documents(read_table(spark, folder, "model_objects"))


def _read_latest_pointer(spark: SparkSession, folder: str) -> str | None:
    return resolve_latest_pointer(read_table(spark, folder, "pointer_writes"))


def _load_current_run(spark: SparkSession, folder: str) -> ServedRun:
    run_id = _read_latest_pointer(spark, folder)
    return ServedRun.from_documents(
        documents_of(read_table(spark, folder, "model_objects"), run_id), run_id
    )


def _read_epoch_log(spark: SparkSession, folder: str) -> DataFrame:
    return history.get_latest_epoch_losses(read_table(spark, folder, "epoch_log"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Find each logged run's stop epoch and best epoch under early stopping with a patience of five epochs."""
    return history.find_stopping_points(_read_epoch_log(spark, folder))


EARLY_STOPPING_SQL = f"""
WITH marked AS (
    SELECT *, val_loss < least('inf'::DOUBLE, min(val_loss) OVER earlier) AS improves FROM ({_EPOCHS_SQL})
    WINDOW earlier AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
waits AS (SELECT *, step - max(if(improves, step, 0)) OVER (PARTITION BY run_id ORDER BY step) AS waited FROM marked),
stops AS (SELECT *, min(epoch) FILTER (waited = 5) OVER (PARTITION BY run_id) AS stop_epoch FROM waits)
SELECT run_id, count(*) AS n_epochs, stop_epoch,
       max(epoch) FILTER (improves AND (epoch > stop_epoch) IS NOT TRUE) AS best_epoch,
       min(val_loss) FILTER (improves AND (epoch > stop_epoch) IS NOT TRUE) AS best_val_loss,
       count(*) FILTER (epoch > stop_epoch) AS epochs_saved
FROM stops GROUP BY run_id, stop_epoch"""


def plateau_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged epoch's learning rate, multiplied by 0.2 when validation loss plateaus for three epochs."""
    return history.compute_learning_rates(_read_epoch_log(spark, folder))


PLATEAU_SCHEDULE_SQL = f"""
WITH RECURSIVE epochs AS MATERIALIZED ({_EPOCHS_SQL}),
walk(run_id, step, epoch, best, waited, learning_rate, next_rate) AS (
    SELECT DISTINCT run_id, 0::BIGINT, 0, 'inf'::DOUBLE, 0, 1e-3, 1e-3 FROM epochs
    UNION ALL
    SELECT e.run_id, e.step, e.epoch, if(val_loss < best - 1e-4, val_loss, best),
           if(val_loss < best - 1e-4, 0, (waited + 1) % 3), next_rate,
           if(NOT val_loss < best - 1e-4 AND waited = 2, greatest(next_rate * 2e-1, 1e-5), next_rate)
    FROM walk JOIN epochs e ON e.run_id = walk.run_id AND e.step = walk.step + 1)
SELECT run_id, epoch, learning_rate, next_rate, next_rate < learning_rate AS reduced FROM walk WHERE step > 0"""


def publish_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every scored run to a new model store, and return the stored metrics with the current run flagged."""
    store = empty_store(spark)
    published = publish(read_evaluation_pairs(spark, folder), CLASS_NAMES, store)
    documents, current_run_id = run_concurrently(
        spark, store.documents, store.current_run_id
    )
    run_metrics = published.join(
        runs.extract_headline_metrics(documents).withColumnRenamed("run_id", "folder"),
        "folder",
    )
    return run_metrics.selectExpr(
        "* EXCEPT (folder)", f"folder <=> {literal(current_run_id)} AS is_current"
    )


PUBLISHED_RUNS_SQL = f"""
SELECT *, run_id = (SELECT run_id FROM ({PAIRS_SQL}) ORDER BY scored_at DESC, run_id DESC LIMIT 1) AS is_current
FROM ({WEIGHTED_METRICS_SQL})
JOIN (SELECT run_id, to_json(list(counts ORDER BY label))::VARCHAR AS confusion_matrix
      FROM (SELECT run_id, label, list(n_samples ORDER BY prediction) AS counts
            FROM ({CONFUSION_MATRIX_SQL}) GROUP BY ALL)
      GROUP BY run_id) USING (run_id)"""


def model_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current run's headline metrics, per-class metrics, confusion matrix and metadata summary."""
    return _load_current_run(spark, folder).statistics()


MODEL_STATS_SQL = f"""
SELECT run_id, k AS class_index, labels[k + 1] AS class_label, accuracy, "precision", recall, f1_score,
       (metrics -> '$.per_class_metrics.precision' ->> k)::DOUBLE AS class_precision,
       (metrics -> '$.per_class_metrics.recall' ->> k)::DOUBLE AS class_recall,
       (metrics -> '$.per_class_metrics.f1_score' ->> k)::DOUBLE AS class_f1,
       (metrics -> '$.per_class_metrics.support' ->> k)::BIGINT AS support,
       trim(metrics -> 'confusion_matrix' ->> k, '[]') AS confusion_row, summary AS metadata_summary
FROM (SELECT *, unnest(range(len(labels)))::INT AS k FROM ({_CURRENT_SQL}))"""


def model_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current run's ID, classes, class mapping and number of evaluated samples."""
    return _load_current_run(spark, folder).info()


MODEL_INFO_SQL = f"""
SELECT run_id, len(labels)::INT AS num_classes, array_to_string(labels, ',') AS class_labels,
       (SELECT coalesce(string_agg(key || '=' || last, ',' ORDER BY key), '')
        FROM (SELECT key, arg_max(value, id) AS last FROM json_each(mapping) GROUP BY key)) AS class_mapping,
       total_samples_evaluated
FROM ({_CURRENT_SQL})"""


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return a health check showing whether a complete run would load on startup, and its ID."""
    return _load_current_run(spark, folder).health()


RUN_STATUS_SQL = f"""
SELECT {_POINTER_SQL} AS requested_run, count(*) > 0 AS model_loaded, max(run_id) AS last_updated,
       count(summary) > 0 AS has_summary
FROM ({_CURRENT_SQL})"""


def reload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run being served after each pointer update."""
    return runs.replay_reloads(
        read_table(spark, folder, "pointer_writes"), _read_documents(spark, folder)
    )


RELOAD_HISTORY_SQL = f"""
WITH runs AS ({RUNS_SQL})
SELECT served.*, accuracy AS served_accuracy
FROM (SELECT version_id, requested_run, run_id IS NOT NULL AS reloaded,
             last_value(run_id IGNORE NULLS) OVER (ORDER BY written_at, version_id) AS served_run
      FROM ({_REQUESTS_SQL}) LEFT JOIN runs ON run_id = requested_run AND ready_at <= written_at) served
LEFT JOIN runs ON run_id = served_run"""


def scan_run_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """List each stored run with the status of its reports and whether it can be served."""
    return runs.build_run_overview(_read_documents(spark, folder))


RUN_ARTIFACTS_SQL = f"""
SELECT run_id,
       if(metrics IS NOT NULL, 'valid', if('metrics.json' IN names, 'invalid', 'missing')) AS metrics_state,
       if(mapping IS NOT NULL, 'valid', if('class_mapping.json' IN names, 'invalid', 'missing')) AS mapping_state,
       if(summary IS NOT NULL, 'valid', if('metadata_summary.json' IN names, 'invalid', 'missing')) AS summary_state,
       loadable, accuracy, "precision", recall, f1_score, len(labels)::INT AS num_classes, total_samples_evaluated,
       (summary ->> 'total_samples')::BIGINT AS total_samples, (summary ->> '$.age_statistics.mean')::DOUBLE AS mean_age
FROM ({RUNS_SQL})"""


def flatten_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all stored classification reports into rows, to compare per-class metrics across runs."""
    return runs.extract_report_entries(_read_documents(spark, folder))


RUN_REPORTS_SQL = f"""
SELECT run_id, key AS entry, (value ->> 'precision')::DOUBLE AS precision, (value ->> 'recall')::DOUBLE AS recall,
       (value ->> 'f1-score')::DOUBLE AS f1_score, (value ->> 'support')::DOUBLE AS support,
       if(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), value ->> '$', NULL)::DOUBLE AS accuracy
FROM (SELECT run_id, metrics -> 'classification_report' AS report FROM ({RUNS_SQL})), json_each(report)
WHERE json_type(report) = 'OBJECT' QUALIFY id = max(id) OVER (PARTITION BY run_id, key)"""


def audit_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find loadable runs with a missing headline metric or inconsistent reports."""
    return runs.find_inconsistencies(_read_documents(spark, folder))


INCONSISTENT_RUNS_SQL = f"""
WITH loaded AS (
    SELECT *, (metrics -> 'confusion_matrix')::DOUBLE[][] AS matrix, [list_sum([0] || r) FOR r IN matrix] AS row_sums
    FROM ({RUNS_SQL}) WHERE loadable)
SELECT run_id, 'missing_metric' AS problem FROM loaded
WHERE isfinite(accuracy + "precision" + recall + f1_score) IS NOT TRUE
UNION ALL SELECT run_id, 'mapping_differs_from_labels' FROM loaded
WHERE (list_sort(list_distinct(json_keys(mapping))) = list_sort(labels)
       AND NOT EXISTS (FROM (SELECT key, arg_max(value, id) AS last FROM json_each(mapping) GROUP BY key)
                       WHERE last::VARCHAR IS DISTINCT FROM (list_position(labels, key) - 1)::VARCHAR)) IS NOT TRUE
UNION ALL SELECT run_id, 'support_differs_from_matrix' FROM loaded
WHERE ((metrics -> '$.per_class_metrics.support')::DOUBLE[] = row_sums) IS NOT TRUE
UNION ALL SELECT run_id, 'accuracy_differs_from_matrix' FROM loaded
WHERE (abs(accuracy - list_sum([r[k] FOR r, k IN matrix]) / list_sum(row_sums)) <= 1e-6) IS NOT TRUE"""


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank servable runs by weighted F1, with each run's best epoch and F1 difference from the current run."""
    stopping_points, current_run_id = run_concurrently(
        spark,
        lambda: early_stopping(spark, folder),
        lambda: _read_latest_pointer(spark, folder),
    )
    return runs.build_leaderboard(
        _read_documents(spark, folder), stopping_points, current_run_id
    )


RUN_LEADERBOARD_SQL = f"""
SELECT run_id, row_number() OVER (ORDER BY f1_score DESC, run_id) AS place, f1_score, accuracy, best_epoch,
       best_val_loss, is_current, f1_score - max(f1_score) FILTER (is_current) OVER () AS f1_lead
FROM (SELECT *, run_id IS NOT DISTINCT FROM {_POINTER_SQL} AS is_current FROM ({RUNS_SQL}))
LEFT JOIN ({EARLY_STOPPING_SQL}) USING (run_id) WHERE loadable AND isfinite(f1_score)"""
