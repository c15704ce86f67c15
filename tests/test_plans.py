"""Tests for the correctness and skew handling of ranking, join, checkpoint and task helpers."""

import itertools
import random
from types import SimpleNamespace

import numpy as np
import pytest

from lesionlake.functions.expressions import double, literal
from lesionlake.plans import joins, ordering, scratch, tasks
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.queries import evaluation, landing, metadata, runs
from tests.compare import assert_same_rows
from tests.samples import make_dataframe, local_path


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("unsliced_rows", [0, 10_000], ids=["sliced", "whole"])
def test_running_aggregates_match_python_reference(spark, monkeypatch, unsliced_rows):
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", unsliced_rows)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 40)
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "", "a", "b"]
    rows = [
        (rng.choice(groups), key, rng.choice([None] * 30 + [key % 97]))
        for key in range(600)
    ]
    df = make_dataframe(spark, rows, "g string, k int, v int")

    expected = []
    for group in set(groups):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        for row_number, row in enumerate(group_rows, 1):
            running_max = max(
                (v for _, _, v in group_rows[:row_number] if v is not None),
                default=None,
            )
            expected.append((*row, row_number, len(group_rows), running_max))
    ranked_df = ordering.with_row_number(df, ["-k"], ["g"])
    assert_same_rows(
        ordering.with_running_aggregate(ranked_df, "top", "max", "v", ["-k"], ["g"]),
        expected,
    )

    totals_df = ordering.with_running_aggregate(df, "total", "sum", "k", ["k"]).select(
        "k", "total"
    )
    assert_same_rows(totals_df, enumerate(itertools.accumulate(range(600))))


def test_skewed_group_is_ranked_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 5_000)
    ranked_df = ordering.with_row_number(
        spark.range(50_000).selectExpr("'hot' AS g", "id"), ["id"], ["g"]
    )
    checked_df = ranked_df.selectExpr(
        "spark_partition_id() AS task", "place = id + 1 AS exact"
    )
    partition_sizes_df = checked_df.groupBy("task", "exact").count()
    assert all(
        row.exact and row["count"] < 10_000 for row in partition_sizes_df.collect()
    )


def test_lookup_join_allows_skew_optimization_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id < 27000, 0, id) AS k", "id"
    )
    lookup_df = skewed_df.groupBy("k").count()
    assert "skew=true" in executed_plan(
        joins.lookup_join(skewed_df, lookup_df, "k").groupBy("k").sum("id", "count")
    )
    assert "skew=true" not in executed_plan(
        skewed_df.join(lookup_df, "k", "left").groupBy("k").sum("id", "count")
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(1 << 20, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, settings, monkeypatch, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    joined_df = joins.lookup_join(
        spark.range(100), joins.broadcast_if_small(spark.range(10)), "id", "inner"
    )
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == broadcast
    assert joined_df.count() == 10


def test_scratch_folders_are_unique_and_inside_shared_folder(spark):
    first, second = (
        local_path(scratch.scratch_folder(spark, "test")) for _ in range(2)
    )
    assert first != second
    assert first.parent == local_path(scratch.shared_folder(spark))


def test_checkpoint_dir_is_required_outside_local_mode(monkeypatch):
    monkeypatch.setattr(scratch, "qualify", lambda _, location: location)
    checkpoint_dirs = []

    def make_session(master: str, conf: dict) -> SimpleNamespace:
        stubs = {
            "getCheckpointDir": lambda: None,
            "setCheckpointDir": checkpoint_dirs.append,
        }
        return SimpleNamespace(
            sparkContext=SimpleNamespace(master=master, applicationId=master, **stubs),
            conf=conf,
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_session("yarn", {}))
    assert (
        scratch.shared_folder(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    local_dir = scratch.shared_folder(make_session("local[2]", {}))
    assert checkpoint_dirs == ["hdfs:///shared", local_dir]


def test_checkpoint_reports_metrics_for_empty_dataframes(spark):
    empty_join_df = spark.range(5).join(
        spark.range(5).filter("id > 9").distinct(), "id"
    )
    for df in (spark.range(5).limit(0), empty_join_df):
        assert scratch.checkpoint_with_metrics(df, n="count(*)", top="max(id)")[1] == {
            "n": 0,
            "top": None,
        }


def test_only_small_scans_are_repartitioned_to_default_parallelism(spark):
    large_df = spark.range(10**12)
    assert tasks.repartition_if_small(large_df, "id") is large_df
    repartitioned_df = tasks.repartition_if_small(
        spark.range(0, 100, numPartitions=1), "id"
    )
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_computed_columns_stay_aligned_when_batches_are_split(spark):
    def make_large_payload(number):
        return (bytes([number]) * (12 << 20),) if number != 3 else None

    df = tasks.with_computed_columns(
        spark.range(0, 8, numPartitions=1), make_large_payload, ["id"], "big binary"
    )
    expected = [
        (number, bytes([number]) if number != 3 else None) for number in range(8)
    ]
    assert_same_rows(df.selectExpr("id", "substring(big, -1)"), expected)


def test_tree_aggregation_sums_vectors_across_many_partitions(spark):
    n_partitions = tasks.VECTORS_PER_SUM + 8
    df = spark.range(0, 35, numPartitions=n_partitions)
    total = tasks.sum_over_partitions(
        df, n_partitions, lambda batch: np.array([len(batch), np.sum(batch["id"])])
    )
    assert total.tolist() == [35, sum(range(35))]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_sql_literals_round_trip(spark):
    texts = [
        None,
        "",
        "it's",
        "\\'",
        "\\",
        "a\\%\\_",
        "${spark.app.name}",
        "{x}",
        "\n\r\0",
        "\\u0041",
        "\U0001f600",
    ]
    numbers = [None, 0.1 + 0.2, -1e-320, float("inf"), float("-inf"), float("nan")]
    actual = (
        spark.range(1).selectExpr(*map(literal, texts), *map(double, numbers)).collect()
    )
    assert_same_rows(actual, [texts + numbers], tolerance=0)


@pytest.mark.parametrize(
    "query",
    [
        metadata.stage_audit,
        landing.transfer_tally,
        evaluation.roc_auc,
        runs.scan_run_artifacts,
    ],
    ids=lambda query: query.__name__,
)
def test_table_queries_run_in_jvm_and_use_only_equi_joins(spark, tiny, query):
    plan = executed_plan(query(spark, tiny))
    assert not any(
        node in plan
        for node in ("Python", "MapInArrow", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [landing.rebase_paths, landing.reconcile_images_labels],
    ids=lambda q: q.__name__,
)
def test_file_queries_push_down_prefix_filter_and_prune_content(
    spark, settings, tiny, query
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(query(spark, tiny))
    assert "StringStartsWith(object_key,raw/" in plan
    assert "content" not in plan


def test_confident_errors_applies_limit_before_shuffle(spark, tiny):
    assert "10, Partial" in executed_plan(evaluation.confident_errors(spark, tiny))
