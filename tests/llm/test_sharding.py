"""Shards are balanced by bytes and numbered contiguously, even if a third of the records are duplicates."""

import random

from lesionlake.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.texts import documents


def test_shards_are_balanced_contiguous_and_split_only_hot_keys(spark, tmp_path):
    rng = random.Random(7)
    texts = [str(n) * int(rng.paretovariate(2) * 5) for n in range(4000)]
    docs = documents(
        spark, [*texts, *texts[:500], *["the same hot text " * 3] * 2500, None]
    )
    sharded_df = assign_shards(docs, 8, tolerance=0.02)
    sharded_pdf = sharded_df.selectExpr(
        "*", "coalesce(octet_length(text), 0) + 1 AS size"
    ).toPandas()

    mean_bytes = sharded_pdf["size"].sum() / 8
    assert set(sharded_pdf.shard) == set(range(8))
    for _, shard in sharded_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert abs(shard["size"].sum() - mean_bytes) <= max(
            0.02 * mean_bytes, sharded_pdf["size"].max()
        )
    groups = sharded_pdf.groupby("text").agg(
        n_shards=("shard", "nunique"), n_bytes=("size", "sum")
    )
    assert (
        groups.n_shards.max() >= 3
        and (groups[groups.n_bytes <= 0.02 * mean_bytes].n_shards == 1).all()
    )

    write_shards(
        assign_shards(docs.repartition(5, "text"), 8, tolerance=0.02),
        f"{tmp_path}/shards",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns), sharded_df
    )
