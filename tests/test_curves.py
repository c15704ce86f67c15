"""Exact ROC AUC scales to more scores by adding tasks rather than increasing task size."""

import re

import numpy as np

from lesionlake.operators import curves
from tests.compare import assert_same_rows
from tests.samples import make_dataframe


def test_exact_auc_shuffle_partitions_scale_with_score_count(spark, monkeypatch):
    monkeypatch.setattr(curves, "CELLS_PER_TASK", 100)
    n_tasks = 3 * spark.sparkContext.defaultParallelism + 1
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 50 * n_tasks)
    scores = (rng.integers(-99, 257, (50 * n_tasks, 2)) / 256).clip(0)
    rows = [
        ("run", str(n), int(label), probs.tolist())
        for n, (label, probs) in enumerate(zip(labels, scores))
    ]
    predictions_df = make_dataframe(
        spark,
        rows,
        "run_id string, image_id string, label int, probabilities array<float>",
    )
    auc_df = curves.compute_auc_per_class(predictions_df)

    expected = []
    for index in range(2):
        positives = scores[labels == index, index]
        negatives = scores[labels != index, index]
        auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        expected.append(("run", index, len(positives), len(negatives), float(auc)))
    assert_same_rows(auc_df, expected)
    partition_counts = re.findall(
        r"Exchange \w+\(.*, (\d+)\), ",
        auc_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert set(partition_counts) == {str(n_tasks)}
