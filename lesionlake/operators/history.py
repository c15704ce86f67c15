"""Apply early stopping and the learning-rate schedule to the training logs of multiple runs.

Both rules process a run's epochs in order, as a fold over bounded-size arrays, so an arbitrarily long
log never has to fit in a single row.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import array, double, named_columns, struct
from lesionlake.learning.schedule import PATIENCE, ReduceLROnPlateau
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics

EPOCHS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class _FoldRule:
    """A SQL fold. ``step`` maps a ``state`` and an epoch ``e`` to the next state until the stop condition ``settled`` holds."""

    start: str
    step: str
    settled: str


def get_latest_epoch_losses(log: DataFrame) -> DataFrame:
    """Return the latest logged ``val_loss`` for each ``run_id`` and ``epoch``. Supports streaming DataFrames."""
    return log.groupBy("run_id", "epoch").agg(
        *named_columns(val_loss="max_by(val_loss, log_id)")
    )


def _with_final_state(lines: DataFrame, rule: _FoldRule) -> DataFrame:
    """Group each run's ``epochs`` with a non-null loss into sorted blocks and attach the run's final ``state`` to each."""
    blocks, metrics = checkpoint_with_metrics(
        lines.filter("val_loss IS NOT NULL")
        .groupBy("run_id", *named_columns(block=f"epoch DIV {EPOCHS_PER_BLOCK}"))
        .agg(
            *named_columns(epochs="sort_array(collect_list(struct(epoch, val_loss)))")
        ),
        several="coalesce(min(block) < max(block), false)",
    )

    def fold_expr(initial_state: str) -> str:
        return f"aggregate(epochs, {initial_state}, (state, e) -> IF({rule.settled}, state, {rule.step}))"

    if not metrics["several"]:
        return blocks.selectExpr(
            "run_id", "epochs", f"{fold_expr(rule.start)} AS state"
        )

    # Each iteration advances all unfinished runs by one block. Most runs finish within the first block.
    blocks = checkpoint(
        blocks.selectExpr(
            "*", "row_number() OVER (PARTITION BY run_id ORDER BY block) AS turn"
        )
    )
    states = checkpoint(
        blocks.filter("turn = 1").selectExpr(
            "run_id", f"{fold_expr(rule.start)} AS state"
        )
    )
    for iteration in itertools.count(2):
        with_next_block = states.join(
            blocks.filter(f"turn = {iteration}"), "run_id", "left"
        )
        is_active = f"epochs IS NOT NULL AND NOT ({rule.settled})"
        updated = with_next_block.selectExpr(
            "run_id",
            f"{is_active} AS moved",
            f"IF({is_active}, {fold_expr('state')}, state) AS state",
        )
        states, metrics = checkpoint_with_metrics(updated, n_moved="count_if(moved)")
        states = states.drop("moved")
        if not metrics["n_moved"]:
            return lookup_join(blocks.select("run_id", "epochs"), states, "run_id")


def find_stopping_points(lines: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Find each run's early stopping epoch and best epoch from ``get_latest_epoch_losses`` output.

    A run stops after ``patience`` consecutive epochs without a strictly lower loss and keeps the best epoch's weights.
    Null losses are skipped, NaN never counts as an improvement, and epochs after the stop affect neither result.
    """
    improved_state = struct(
        best_loss="e.val_loss", best_epoch="e.epoch", waited="0", stop_epoch="int(NULL)"
    )
    plateau_state = struct(
        best_loss="state.best_loss",
        best_epoch="state.best_epoch",
        waited="state.waited + 1",
        stop_epoch=f"IF(state.waited + 1 >= {patience}, e.epoch, NULL)",
    )
    rule = _FoldRule(
        start=struct(
            best_loss="double('inf')",
            best_epoch="int(NULL)",
            waited="0",
            stop_epoch="int(NULL)",
        ),
        step=f"IF(e.val_loss < state.best_loss, {improved_state}, {plateau_state})",
        settled="state.stop_epoch IS NOT NULL",
    )
    return (
        _with_final_state(lines, rule)
        .groupBy("run_id")
        .agg(
            *named_columns(
                n_epochs="sum(size(epochs))",
                stop_epoch="max(state.stop_epoch)",
                best_epoch="max(state.best_epoch)",
                best_val_loss="max(nvl2(state.best_epoch, state.best_loss, NULL))",
                epochs_saved="sum(size(filter(epochs, e -> e.epoch > state.stop_epoch)))",
            )
        )
    )


def compute_learning_rates(
    lines: DataFrame, scheduler: ReduceLROnPlateau = ReduceLROnPlateau()
) -> DataFrame:
    """Compute each epoch's ``learning_rate``, ``next_rate`` and ``reduced`` flag from ``get_latest_epoch_losses`` output."""
    rates = scheduler.rates()
    # The rate reaches its minimum after a few reductions, so their epochs fully describe the schedule.
    improved_state = struct(best_loss="e.val_loss", waited="0", cuts="state.cuts")
    plateau_state = struct(
        best_loss="state.best_loss", waited="state.waited + 1", cuts="state.cuts"
    )
    reduced_state = struct(
        best_loss="state.best_loss",
        waited="0",
        cuts="array_append(state.cuts, e.epoch)",
    )
    rule = _FoldRule(
        start=struct(
            best_loss="double('inf')", waited="0", cuts="CAST(array() AS ARRAY<INT>)"
        ),
        step=f"""CASE WHEN e.val_loss < state.best_loss - {double(scheduler.min_gain)} THEN {improved_state}
                      WHEN state.waited + 1 < {scheduler.patience} THEN {plateau_state} ELSE {reduced_state} END""",
        settled=f"size(state.cuts) = {len(rates) - 1}",
    )
    rates_expr = array(map(double, rates))
    epochs = _with_final_state(lines, rule).selectExpr(
        "run_id", "state", "explode(epochs.epoch) AS epoch"
    )
    return epochs.selectExpr(
        "run_id",
        "epoch",
        f"{rates_expr}[size(filter(state.cuts, cut -> cut < epoch))] AS learning_rate",
        f"{rates_expr}[size(filter(state.cuts, cut -> cut <= epoch))] AS next_rate",
        "array_contains(state.cuts, epoch) AS reduced",
    )
