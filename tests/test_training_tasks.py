"""Tests that expensive processing of class folders is partitioned by image count, not just size in bytes."""

from lesionlake.jobs.training import split_class_files
from lesionlake.plans import tasks
from lesionlake.sources.buckets import TableBucket
from lesionlake.sources.class_folders import Tree


def test_partition_count_scales_with_number_of_small_images(spark, monkeypatch):
    monkeypatch.setattr(tasks, "COSTLY_ROWS_PER_TASK", 100)
    n_images = 400 * spark.sparkContext.defaultParallelism
    key_expr = "concat(id % 2, '/', id, '.png') AS object_key"
    files_df = spark.range(n_images, numPartitions=1).selectExpr(
        key_expr, "now() AS modified_at", "X'00' AS content"
    )
    split_df, _ = split_class_files(Tree(TableBucket(files_df)))
    partition_sizes = [
        row["count"]
        for row in split_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == n_images and max(partition_sizes) < 200
