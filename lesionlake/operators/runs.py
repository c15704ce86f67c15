"""Queries over the runs in a model store, using the output of ``extract_run_documents``.

A run is loadable if its metrics and class mapping are both valid; the summary is optional. Values are
reported as stored. Missing fields are null, and invalid documents contribute no values.
"""

from pyspark.sql import DataFrame

from lesionlake.functions import json_text
from lesionlake.functions.expressions import (
    array,
    double,
    is_finite,
    literal,
    named_columns,
)
from lesionlake.operators.class_metrics import MEASURES
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.ordering import with_row_number, with_running_aggregate
from lesionlake.sources.model_store import (
    MAPPING,
    MAPPING_SCHEMA,
    METRICS,
    METRICS_SCHEMA,
    SUMMARY,
    SUMMARY_SCHEMA,
)

_IS_REQUIRED_DOCUMENT = f"document IN ('{METRICS}', '{MAPPING}')"
_SAMPLES_EVALUATED = "aggregate(metrics.per_class_metrics.support, 0L, (s, n) -> try_add(s, try_cast(n AS BIGINT)))"


def _is_valid(document: str) -> str:
    return f"count_if(document = '{document}' AND body IS NOT NULL) > 0"


# Aggregate expressions over a single run's documents.
IS_LOADABLE = f"({_is_valid(METRICS)} AND {_is_valid(MAPPING)})"
HAS_SUMMARY = f"({_is_valid(SUMMARY)})"


def _body_expr(document: str) -> str:
    return f"max(body) FILTER (WHERE document = '{document}')"


def _state_expr(document: str) -> str:
    exists = f"count_if(document = '{document}') > 0"
    return f"CASE WHEN {_is_valid(document)} THEN 'valid' WHEN {exists} THEN 'invalid' ELSE 'missing' END"


def _parse_json_expr(document: str, schema: str) -> str:
    return json_text.parse_json(f"IF(document = '{document}', body, NULL)", schema)


def parse_loadable_runs(documents: DataFrame) -> DataFrame:
    """Return one row per loadable run with parsed ``metrics`` and ``mapping`` and the raw ``summary`` text."""
    bodies = named_columns(
        metrics=_body_expr(METRICS),
        mapping=_body_expr(MAPPING),
        summary=_body_expr(SUMMARY),
    )
    loadable_runs = (
        documents.groupBy("run_id")
        .agg(*bodies)
        .filter("metrics IS NOT NULL AND mapping IS NOT NULL")
    )
    return loadable_runs.selectExpr(
        "run_id",
        f"{json_text.parse_json('metrics', METRICS_SCHEMA)} AS metrics",
        f"{json_text.parse_json('mapping', MAPPING_SCHEMA)} AS mapping",
        "summary",
    )


def extract_headline_metrics(documents: DataFrame) -> DataFrame:
    """Return each loadable run's sample count, four headline metrics and confusion matrix (as compact JSON)."""
    return parse_loadable_runs(documents).selectExpr(
        "run_id",
        f"{_SAMPLES_EVALUATED} AS n_samples",
        *(f"metrics.{name}" for name in ("accuracy", *MEASURES)),
        "to_json(try_cast(metrics.confusion_matrix AS ARRAY<ARRAY<BIGINT>>)) AS confusion_matrix",
    )


def extract_class_statistics(documents: DataFrame) -> DataFrame:
    """Return one row per loadable run and class with its metrics, confusion matrix row and run-level metrics."""
    classes = parse_loadable_runs(documents).selectExpr(
        "*", "posexplode(metrics.class_labels) AS (class_index, class_label)"
    )
    return classes.selectExpr(
        "run_id",
        "class_index",
        "class_label",
        *(f"metrics.{name}" for name in ("accuracy", *MEASURES)),
        "get(metrics.per_class_metrics.precision, class_index) AS class_precision",
        "get(metrics.per_class_metrics.recall, class_index) AS class_recall",
        "get(metrics.per_class_metrics.f1_score, class_index) AS class_f1",
        "try_cast(get(metrics.per_class_metrics.support, class_index) AS BIGINT) AS support",
        "array_join(get(metrics.confusion_matrix, class_index), ',', 'null') AS confusion_row",
        "summary AS metadata_summary",
    )


def describe_runs(documents: DataFrame) -> DataFrame:
    """Return each loadable run's classes, class mapping and number of evaluated samples."""
    mapping = f"transform({json_text.deduplicate_entries('mapping')}, e -> concat(e.key, '=', coalesce(e.value, 'null')))"
    return parse_loadable_runs(documents).selectExpr(
        "run_id",
        "array_size(metrics.class_labels) AS num_classes",
        "array_join(metrics.class_labels, ',') AS class_labels",
        f"array_join({mapping}, ',') AS class_mapping",
        f"{_SAMPLES_EVALUATED} AS total_samples_evaluated",
    )


def health(documents: DataFrame, run_id: str | None) -> DataFrame:
    """Return exactly one row indicating whether the run referenced by the pointer is loadable."""
    return documents.filter(f"run_id = {literal(run_id)}").selectExpr(
        f"{literal(run_id)} AS requested_run",
        f"{IS_LOADABLE} AS model_loaded",
        f"IF({IS_LOADABLE}, {literal(run_id)}, NULL) AS last_updated",
        f"{IS_LOADABLE} AND {HAS_SUMMARY} AS has_summary",
    )


def build_run_overview(documents: DataFrame) -> DataFrame:
    """Return the document states and key metrics of every run. Only the extracted values are shuffled."""
    metric_exprs = {name: f"metrics.{name}" for name in ("accuracy", *MEASURES)} | {
        "num_classes": "array_size(metrics.class_labels)",
        "total_samples_evaluated": _SAMPLES_EVALUATED,
        "total_samples": "try_cast(summary.total_samples AS BIGINT)",
        "mean_age": "summary.age_statistics.mean",
    }
    states = {
        "metrics_state": _state_expr(METRICS),
        "mapping_state": _state_expr(MAPPING),
        "summary_state": _state_expr(SUMMARY),
    }
    parsed = documents.selectExpr(
        "*",
        f"{_parse_json_expr(METRICS, METRICS_SCHEMA)} AS metrics",
        f"{_parse_json_expr(SUMMARY, SUMMARY_SCHEMA)} AS summary",
    )
    return parsed.groupBy("run_id").agg(
        *named_columns(
            **states,
            loadable=IS_LOADABLE,
            **{name: f"max({expr})" for name, expr in metric_exprs.items()},
        )
    )


def check_readiness(documents: DataFrame) -> DataFrame:
    """Return each run's serving readiness, ``ready_at`` timestamp and accuracy. Supports streaming DataFrames."""
    parsed = documents.selectExpr(
        "*",
        f"{_parse_json_expr(METRICS, 'accuracy double')}.accuracy AS stored_accuracy",
    )
    return parsed.groupBy("run_id").agg(
        *named_columns(
            ready=IS_LOADABLE,
            ready_at=f"IF({IS_LOADABLE}, max(IF({_IS_REQUIRED_DOCUMENT}, modified_at, NULL)), NULL)",
            accuracy=f"IF({IS_LOADABLE}, max(stored_accuracy), NULL)",
            has_summary=HAS_SUMMARY,
        )
    )


def extract_report_entries(documents: DataFrame) -> DataFrame:
    """Explode each run's classification report into one row per entry. Entries are objects or a scalar accuracy."""
    metrics = json_text.parse_json(
        json_text.blank_string_values("body"),
        "classification_report map<string, string>",
    )
    fields = {**MEASURES, "support": "support"}
    schema = ", ".join(f"`{key}` double" for key in fields.values())
    measures = json_text.parse_json("IF(startswith(value, '{'), value, NULL)", schema)
    return (
        documents.filter(f"document = '{METRICS}'")
        .selectExpr("run_id", f"{metrics}.classification_report AS report")
        .selectExpr(
            "run_id",
            f"inline({json_text.deduplicate_entries('report')}) AS (entry, value)",
        )
        .selectExpr(
            "*", f"{measures} AS measures", f"{json_text.number('value')} AS accuracy"
        )
        .selectExpr(
            "run_id",
            "entry",
            *(f"measures.`{key}` AS {name}" for name, key in fields.items()),
            "accuracy",
        )
    )


def find_inconsistencies(documents: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Check loadable runs for missing fields and inconsistent reports, returning one row per ``problem``."""
    matrix = "try_cast(metrics.confusion_matrix AS ARRAY<ARRAY<DOUBLE>>)"

    def array_sum(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (s, n) -> s + n)"

    reports = parse_loadable_runs(documents).selectExpr(
        "run_id",
        "mapping",
        "metrics.*",
        f"transform({matrix}, counts -> {array_sum('counts')}) AS row_sums",
        f"{array_sum(f'transform({matrix}, (counts, k) -> get(counts, k))')} AS hits",
    )
    expected_mapping = "sort_array(transform(class_labels, (name, k) -> struct(name AS key, string(k) AS value)))"
    checks = {
        "missing_metric": " AND ".join(
            is_finite(name) for name in ("accuracy", *MEASURES)
        ),
        "mapping_differs_from_labels": f"{json_text.deduplicate_entries('mapping')} = {expected_mapping}",
        "support_differs_from_matrix": "CAST(per_class_metrics.support AS ARRAY<DOUBLE>) = row_sums",
        "accuracy_differs_from_matrix": f"abs(accuracy - try_divide(hits, {array_sum('row_sums')})) <= {double(tolerance)}",
    }
    problems = array(
        f"IF({condition}, NULL, '{problem}')" for problem, condition in checks.items()
    )
    return reports.selectExpr(
        "run_id", f"explode(array_compact({problems})) AS problem"
    )


def build_leaderboard(
    documents: DataFrame, best_epochs: DataFrame, current_run_id: str | None
) -> DataFrame:
    """Rank loadable runs by descending F1, with their best logged epoch and F1 difference from the current run."""
    runs = build_run_overview(documents.filter(_IS_REQUIRED_DOCUMENT)).filter(
        f"loadable AND {is_finite('f1_score')}"
    )
    ranked = with_row_number(
        runs.select("run_id", "f1_score", "accuracy"), ["-f1_score", "run_id"]
    )
    is_current = f"run_id <=> {literal(current_run_id)}"
    return (
        ranked.withColumn(
            "current_f1", ranked.filter(is_current).select("f1_score").scalar()
        )
        .join(best_epochs, "run_id", "left")
        .selectExpr(
            "run_id",
            "place",
            "f1_score",
            "accuracy",
            "best_epoch",
            "best_val_loss",
            f"{is_current} AS is_current",
            "f1_score - current_f1 AS f1_lead",
        )
    )


def replay_reloads(pointer_versions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the run served after each pointer update. A failed reload leaves the previous run fully in place."""
    ready_runs = check_readiness(documents.filter(_IS_REQUIRED_DOCUMENT)).filter(
        "ready"
    )
    requests = pointer_versions.selectExpr(
        "version_id", "written_at", f"{json_text.strip_whitespace('body')} AS run_id"
    )
    attempts = lookup_join(requests, ready_runs, "run_id").selectExpr(
        "version_id",
        "written_at",
        "run_id",
        "accuracy",
        "coalesce(ready_at <= written_at, false) AS reloaded",
    )
    successful_reload = (
        "IF(reloaded, struct(written_at, version_id, run_id, accuracy), NULL)"
    )
    return with_running_aggregate(
        attempts, "served", "max", successful_reload, ["written_at", "version_id"]
    ).selectExpr(
        "version_id",
        "run_id AS requested_run",
        "reloaded",
        "served.run_id AS served_run",
        "served.accuracy AS served_accuracy",
    )
