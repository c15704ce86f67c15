"""Exact ranks and running aggregates over groups of any size.

A window function processes each group in a single task. This module range-partitions by the sort order instead,
so a large group spans many partitions, and a small lookup table supplies the aggregate of the preceding ones.
``order`` must list ascending sort expressions that uniquely order the rows within a group.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import column_list, named_columns
from lesionlake.plans.joins import broadcast_if_small, lookup_join
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics

# Tables with at most this many rows, such as most vocabularies and histograms, use a regular window function.
UNSLICED_ROWS = 500
ROWS_PER_SLICE = 1_000_000

_RUNNING_MERGE_EXPRS = {
    "sum": "coalesce(_carried, 0) + _within",
    "max": "greatest(_carried, _within)",
}


def _over_clause(
    group_cols: Sequence[str], order: Sequence[str] = (), frame_end: str = "CURRENT ROW"
) -> str:
    partition = f"PARTITION BY {column_list(group_cols)}" if group_cols else ""
    frame = (
        f"ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        if order
        else ""
    )
    return f"OVER ({partition} {frame})"


def _range_partition_and_sort(
    df: DataFrame, n_rows: int, order: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` (range partition id), ``_position`` (consecutive within it) and ``_part`` (partition and group)."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_SLICE),
    )
    sort_keys = [*group_cols, *map(F.expr, order)]
    partitioned = df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    numbered = partitioned.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _position",
    )
    # Range bounds are sampled, so checkpoint to keep the partitions stable across later passes and retries.
    return checkpoint(numbered).selectExpr(
        "*", f"struct({column_list(['_slice', *group_cols])}) AS _part"
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group (``place``) and the ``group_size``. Requires one shuffle."""
    df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    if metrics["n_rows"] <= UNSLICED_ROWS:
        counts = named_columns(
            place=f"count(*) {_over_clause(group_cols, order)}",
            group_size=f"count(*) {_over_clause(group_cols)}",
        )
        return df.coalesce(1).select("*", *counts)

    partitioned = _range_partition_and_sort(df, metrics["n_rows"], order, group_cols)
    partition_stats = partitioned.groupBy("_part", "_slice", *group_cols).agg(
        *named_columns(_size="count(*)", _last="max(_position)")
    )
    offsets = partition_stats.selectExpr(
        "_part",
        f"sum(_size) {_over_clause(group_cols, ['_slice'])} - _last AS _offset",
        f"sum(_size) {_over_clause(group_cols)} AS _total",
    )
    joined = lookup_join(partitioned, broadcast_if_small(offsets), "_part")
    return joined.select(
        *df.columns, *named_columns(place="_position + _offset", group_size="_total")
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Literal["sum", "max"],
    value_expr: str,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum or maximum of ``value_expr`` within each group. Summed values must not be null."""
    agg_expr = f"{agg_func}({value_expr})"
    df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    if metrics["n_rows"] <= UNSLICED_ROWS:
        return df.coalesce(1).selectExpr(
            "*", f"{agg_expr} {_over_clause(group_cols, order)} AS {name}"
        )

    partitioned = _range_partition_and_sort(df, metrics["n_rows"], order, group_cols)
    prefix_aggregates = (
        partitioned.groupBy("_part", "_slice", *group_cols)
        .agg(*named_columns(_total=agg_expr))
        .selectExpr(
            "_part",
            f"{agg_func}(_total) {_over_clause(group_cols, ['_slice'], '1 PRECEDING')} AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    local_aggregates = partitioned.selectExpr(
        "*", f"{agg_expr} {_over_clause(['_part'], ['_position'])} AS _within"
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined = lookup_join(local_aggregates, F.broadcast(prefix_aggregates), "_part")
    return joined.select(
        *df.columns, *named_columns(**{name: _RUNNING_MERGE_EXPRS[agg_func]})
    )
