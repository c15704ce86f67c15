"""Streaming jobs that monitor training runs from their predictions, epoch logs and reports."""

from pyspark.sql import DataFrame

from lesionlake.functions import scores
from lesionlake.functions.expressions import named_columns, utc_date
from lesionlake.learning.schedule import PATIENCE
from lesionlake.operators.evaluation import get_valid_pairs
from lesionlake.operators.history import get_latest_epoch_losses, find_stopping_points
from lesionlake.operators.runs import check_readiness
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint
from lesionlake.sources.keyed_table import KeyedTable
from lesionlake.sources.model_store import extract_run_documents
from lesionlake.streaming.job import (
    StreamJob,
    is_batch_applied,
    merge_with_stored,
    materialize_aggregate,
)

_DAILY_METRICS_SCHEMA = (
    "run_id string, score_date date, n_samples bigint, accuracy double, log_loss double, "
    "n_right bigint, total_loss double"
)
_DAILY_SUMS = {
    "n_samples": "count(*)",
    "n_right": "count_if(prediction = label)",
    "total_loss": f"sum({scores.cross_entropy('probabilities', 'label')})",
}
_STOP_SIGNALS_SCHEMA = "run_id string, n_epochs bigint, stop_epoch int, best_epoch int, best_val_loss double"


def track_daily_metrics(
    predictions: DataFrame, ground_truth: DataFrame, n_classes: int, location: str
) -> StreamJob:
    """Incrementally aggregate accuracy and log loss by run and UTC date of ``scored_at``.

    Running totals are stored in the table rather than in streaming state. A stateful aggregation would disable
    adaptive query execution, and with it skew join handling for hot image keys.
    """
    table = KeyedTable(
        predictions.sparkSession,
        location,
        _DAILY_METRICS_SCHEMA,
        ["run_id", "score_date"],
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        grouped = get_valid_pairs(batch_df, ground_truth, n_classes).groupBy(
            "run_id", *named_columns(score_date=utc_date("scored_at"))
        )
        batch_sums = checkpoint(grouped.agg(*named_columns(**_DAILY_SUMS)))
        totals = merge_with_stored(
            batch_sums, table, **{name: f"sum({name})" for name in _DAILY_SUMS}
        )
        metrics = totals.selectExpr(
            "*", "n_right / n_samples AS accuracy", "total_loss / n_samples AS log_loss"
        )
        table.upsert(metrics, batch_id=batch_id)

    return StreamJob(predictions, table, upsert_metrics)


def watch_early_stopping(
    epoch_log: DataFrame, location: str, patience: int = PATIENCE
) -> StreamJob:
    """Maintain the early stopping signal and best epoch for each run.

    Late or corrected log records can change or retract a signal, so each micro-batch recomputes the affected runs.
    """
    latest_losses = get_latest_epoch_losses(epoch_log)
    losses_table = KeyedTable(
        epoch_log.sparkSession,
        f"{location}/lines",
        latest_losses.schema,
        ["run_id", "epoch"],
    )
    signals_table = KeyedTable(
        epoch_log.sparkSession, location, _STOP_SIGNALS_SCHEMA, ["run_id"]
    )

    def upsert_signals(batch_df: DataFrame, _: int) -> None:
        affected_runs = losses_table.upsert(batch_df).select("run_id").distinct()
        signals = find_stopping_points(
            lookup_join(losses_table.read(), affected_runs, "run_id", "left_semi"),
            patience,
        )
        signals_table.upsert(
            affected_runs.join(signals, "run_id", "left"),
            delete_where="n_epochs IS NULL",
        )

    return StreamJob(latest_losses, signals_table, upsert_signals)


def register_runs(model_objects: DataFrame, location: str) -> StreamJob:
    """Maintain a run registry, marking a run ``ready`` once both required reports are valid."""
    return materialize_aggregate(
        check_readiness(extract_run_documents(model_objects)), location, "run_id"
    )
