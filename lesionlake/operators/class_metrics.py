"""Compute the confusion matrix, precision, recall and F1 for each run.

Every class is included, even if absent from both the ground truth and the predictions. Division by zero returns 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.functions import json_text
from lesionlake.functions.expressions import array, literal, named_columns, safe_divide

# Maps each metric's column name to its key in the JSON classification report.
MEASURES = {"precision": "precision", "recall": "recall", "f1_score": "f1-score"}


def count_confusion_cells(pairs: DataFrame, **aggregates: str) -> DataFrame:
    """Return the pair count ``n`` and any extra aggregates per ``run_id``, ``label`` and ``prediction``."""
    return pairs.groupBy("run_id", "label", "prediction").agg(
        *named_columns(n="count(*)", **aggregates)
    )


def build_confusion_matrices(cells: DataFrame, n_classes: int) -> DataFrame:
    """Build one ``confusion_matrix`` per run from ``count_confusion_cells`` output, with true classes as rows."""
    class_indices = f"sequence(0, {n_classes - 1})"
    # The collected list is bounded: a run has at most one cell per pair of classes.
    runs = cells.groupBy("run_id").agg(
        *named_columns(
            cells="collect_list(struct(label, prediction, n))", n_samples="sum(n)"
        )
    )
    by_label = f"transform({class_indices}, l -> filter(cells, cell -> cell.label = l))"
    dense_row = f"transform({class_indices}, p -> aggregate(found, 0L, (n, cell) -> IF(cell.prediction = p, cell.n, n)))"
    return runs.selectExpr(
        "run_id",
        "n_samples",
        f"transform({by_label}, found -> {dense_row}) AS confusion_matrix",
    )


def explode_confusion_matrices(matrices: DataFrame) -> DataFrame:
    """Explode confusion matrices into long format, including zero counts."""
    rows = matrices.selectExpr(
        "run_id", "posexplode(confusion_matrix) AS (label, counts)"
    )
    return rows.selectExpr(
        "run_id", "label", "posexplode(counts) AS (prediction, n_samples)"
    )


def _class_sum_expr(term: str) -> str:
    return f"aggregate(classes, 0D, (total, c) -> total + {term})"


def compute_run_metrics(cells: DataFrame, n_classes: int) -> DataFrame:
    """Return ``build_confusion_matrices`` output with the per-class metrics array ``classes`` and summary metrics.

    The summary metrics are ``accuracy`` and the support-weighted means of ``precision``, ``recall`` and ``f1_score``.
    """
    class_counts = """transform(confusion_matrix, (counts, k) -> named_struct(
        'hits', counts[k],
        'support', aggregate(counts, 0L, (total, n) -> total + n),
        'predicted', aggregate(confusion_matrix, 0L, (total, other) -> total + other[k])))"""
    class_metrics = f"""transform({class_counts}, t -> named_struct(
        'precision', {safe_divide("t.hits", "t.predicted")},
        'recall', {safe_divide("t.hits", "t.support")},
        'f1_score', {safe_divide("2 * t.hits", "t.support + t.predicted")},
        'support', t.support,
        'hits', t.hits))"""
    weighted_avgs = (
        f"{_class_sum_expr(f'c.{metric} * c.support')} / n_samples AS {metric}"
        for metric in MEASURES
    )
    per_class = build_confusion_matrices(cells, n_classes).selectExpr(
        "*", f"{class_metrics} AS classes"
    )
    return per_class.selectExpr(
        "*", f"{_class_sum_expr('c.hits')} / n_samples AS accuracy", *weighted_avgs
    )


def _report_entries(class_names: Sequence[str]) -> list[tuple[str, list[str]]]:
    """Return each classification report entry's name and its precision, recall, F1 and support expressions."""
    fields = (*MEASURES, "support")
    per_class = [
        (name, [f"classes[{index}].{field}" for field in fields])
        for index, name in enumerate(class_names)
    ]
    macro_avgs = [
        f"{_class_sum_expr(f'c.{metric}')} / size(classes)" for metric in MEASURES
    ]
    return [
        *per_class,
        ("macro avg", [*macro_avgs, "n_samples"]),
        ("weighted avg", [*MEASURES, "n_samples"]),
    ]


def _named_struct_expr(fields: Sequence[tuple[str, str]]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields)})"


def build_classification_report(
    metrics: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Build a report from ``compute_run_metrics`` output: a row per class, macro and weighted averages, and accuracy."""
    entries = [
        *_report_entries(class_names),
        ("accuracy", ["NULL", "NULL", "accuracy", "n_samples"]),
    ]
    columns = ("entry", *MEASURES, "support")
    rows = (
        _named_struct_expr(list(zip(columns, [literal(name), *values])))
        for name, values in entries
    )
    return metrics.selectExpr("run_id", f"inline({array(rows)})")


def metrics_json(class_names: Sequence[str]) -> str:
    """Return SQL that serialises a ``compute_run_metrics`` row as ``metrics.json``, with all arrays in class order."""
    keys = (*MEASURES.values(), "support")
    report = [
        (name, _named_struct_expr(list(zip(keys, values))))
        for name, values in _report_entries(class_names)
    ]
    report.insert(len(class_names), ("accuracy", "accuracy"))
    fields = [(name, name) for name in ("accuracy", *MEASURES, "confusion_matrix")] + [
        ("classification_report", _named_struct_expr(report)),
        ("class_labels", array(map(literal, class_names))),
        (
            "per_class_metrics",
            _named_struct_expr(
                [(field, f"classes.{field}") for field in (*MEASURES, "support")]
            ),
        ),
    ]
    return json_text.to_pretty_json(_named_struct_expr(fields))


def class_mapping_json(class_names: Sequence[str]) -> str:
    """The text of ``class_mapping.json``, which gives each class name its index."""
    return json_text.to_pretty_json(
        _named_struct_expr(
            [(name, str(index)) for index, name in enumerate(class_names)]
        )
    )
