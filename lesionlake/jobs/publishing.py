"""Evaluate runs and publish their reports to the model store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.operators.class_metrics import (
    class_mapping_json,
    count_confusion_cells,
    metrics_json,
    compute_run_metrics,
)
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.model_store import MAPPING, METRICS, ModelStore, run_folder_name

log = logging.getLogger(__name__)


def build_evaluation_reports(
    confusion_df: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Build each run's two required reports from ``count_confusion_cells``, as ``run_id``, ``document``, ``body``."""
    stack_expr = f"stack(2, '{METRICS}', {metrics_json(class_names)}, '{MAPPING}', {class_mapping_json(class_names)})"
    metrics_df = compute_run_metrics(confusion_df, len(class_names))
    return metrics_df.selectExpr(
        f"{run_folder_name('run_id')} AS run_id", f"{stack_expr} AS (document, body)"
    )


def publish(
    pairs_df: DataFrame, class_names: Sequence[str], store: ModelStore
) -> DataFrame:
    """Write reports for every run in the ``get_valid_pairs`` output, then point to the most recently scored run.

    The pointer is updated only after all reports are written. Returns each ``run_id`` with its ``folder``.
    """
    confusion_df, metrics = checkpoint_with_metrics(
        count_confusion_cells(pairs_df, scored_at="max(scored_at)"),
        current=f"max_by({run_folder_name('run_id')}, struct(scored_at, run_id))",
    )
    if metrics["current"] is None:
        log.warning(
            "No run has a prediction that can be evaluated; nothing is published"
        )
    else:
        store.write_documents(build_evaluation_reports(confusion_df, class_names))
        store.point_to(metrics["current"])
        log.info(
            "Published to %s; the current run is %s",
            store.bucket.location,
            metrics["current"],
        )
    return (
        confusion_df.select("run_id")
        .distinct()
        .selectExpr("run_id", f"{run_folder_name('run_id')} AS folder")
    )
