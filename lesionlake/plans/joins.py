"""Many-to-one lookup joins that tolerate heavily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import quoted
from lesionlake.plans.scratch import checkpoint_with_metrics

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table with unique, non-null keys while allowing Spark to split skewed partitions.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. Next to a ``groupBy`` on the same key, a plain equi-join
    fails both conditions. Null-safe equality hashes differently, so the join always gets its own shuffles.
    """
    renamed_lookup = lookup.withColumnRenamed(key, "_lookup_key")
    return df.join(renamed_lookup, F.expr(f"{quoted(key)} <=> _lookup_key"), how).drop(
        "_lookup_key"
    )


def broadcast_size_expr(row_expr: str = "struct(*)", where: str = "true") -> str:
    """Return an aggregate expression that estimates the broadcast size of the given structs in bytes."""
    return f"coalesce(sum(IF({where}, octet_length(string({row_expr})) + {_ROW_OVERHEAD_BYTES}, 0)), 0)"


def broadcast_within_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the ``broadcast_size_expr`` estimate is within the limit. Larger tables use a shuffle join."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and estimate its size in one pass, then apply ``broadcast_within_limit``."""
    checkpointed, metrics = checkpoint_with_metrics(df, size=broadcast_size_expr())
    return broadcast_within_limit(checkpointed, metrics["size"])
