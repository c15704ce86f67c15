"""Compute ROC AUC from counts per score instead of pairwise sample comparisons.

The trapezoidal area equals the fraction of positive-negative pairs in which the positive scores higher, with ties
counting as half. This requires only the number of negatives below each score.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.functions import scores
from lesionlake.functions.expressions import column_list, named_columns

SLICES_PER_OCTAVE = 16
CELLS_PER_TASK = 1_000_000

_TIED_WINS_EXPR = "0.5D * n_positive * n_negative AS wins"


def _count_by_score(
    pairs: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Count positives and negatives per score. A sample is positive for its true class and negative for all others."""
    exploded = pairs.selectExpr(
        "*", "posexplode(probabilities) AS (class_index, probability)"
    )
    counts = named_columns(
        n_positive="count_if(class_index = label)",
        n_negative="count_if(class_index != label)",
    )
    return exploded.groupBy(*group_cols, *named_columns(score=score)).agg(*counts)


def _merge_ranges(
    ranges: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge each group's score ranges, counting a range's positives as outranking all negatives in lower ranges."""
    running_sum = f"sum(n_negative) OVER (PARTITION BY {column_list(group_cols)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    totals = named_columns(
        n_positive="sum(n_positive)",
        n_negative="sum(n_negative)",
        wins="sum(wins + n_positive * beaten)",
    )
    return (
        ranges.selectExpr("*", f"double({running_sum} - n_negative) AS beaten")
        .groupBy(*group_cols)
        .agg(*totals)
    )


_AUC_EXPR = "try_divide(wins, double(n_positive) * n_negative) AS auc"


def compute_pooled_auc(pairs: DataFrame) -> DataFrame:
    """Compute each run's micro-averaged AUC over all samples and classes, at the fixed thresholds used in training."""
    scored = pairs.select("run_id", "label", "probabilities")
    buckets = _count_by_score(
        scored, ["run_id"], scores.threshold_bucket("probability")
    ).selectExpr("*", _TIED_WINS_EXPR)
    return _merge_ranges(buckets, ["run_id"], "score").selectExpr(
        "run_id", "n_positive AS n_samples", _AUC_EXPR
    )


def compute_auc_per_class(pairs: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest AUC per run and class, or null if there are no positives or no negatives.

    Scores are first merged within narrow log-scale slices. Each slice holds fewer than a million distinct
    single-precision values, which bounds the size of every window partition regardless of run size.

    Nearly every score may be distinct, so aggregation memory grows with partition size. The probabilities are
    therefore counted eagerly, and each step gets a task per ``CELLS_PER_TASK`` values. Pre-aggregating within
    each partition prevents skew from very common scores.
    """
    group_cols = ["run_id", "class_index"]
    n_cells = pairs.selectExpr("coalesce(sum(size(probabilities)), 0)").first()[0]
    n_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_cells / CELLS_PER_TASK),
    )

    def hash_partition(df: DataFrame, *keys: str) -> DataFrame:
        partition_id = (
            f"int(pmod(xxhash64({column_list(keys)}), {n_partitions})) AS block"
        )
        return df.selectExpr("*", partition_id).repartitionById(n_partitions, "block")

    def repartition_and_merge(
        ranges: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        return _merge_ranges(ranges.repartition(n_partitions, *keys), keys, order)

    partitioned = hash_partition(
        pairs.select("run_id", "image_id", "label", "probabilities"),
        "run_id",
        "image_id",
        "probabilities",
    )
    counts = _count_by_score(
        partitioned.select("block", "run_id", "label", "probabilities"),
        ["block", *group_cols],
        "probability",
    )
    by_score = hash_partition(counts.drop("block"), *group_cols, "score").groupBy(
        "block", *group_cols, "score"
    )
    totals = by_score.agg(
        *named_columns(n_positive="sum(n_positive)", n_negative="sum(n_negative)")
    )
    sliced = totals.selectExpr(
        "*",
        _TIED_WINS_EXPR,
        f"IF(score > 0, floor(ln(score) / ln(2) * {SLICES_PER_OCTAVE}), NULL) AS slice",
    )
    merged = repartition_and_merge(
        repartition_and_merge(sliced, [*group_cols, "slice"], "score"),
        group_cols,
        "slice NULLS FIRST",
    )
    return merged.selectExpr(*group_cols, "n_positive", "n_negative", _AUC_EXPR)
