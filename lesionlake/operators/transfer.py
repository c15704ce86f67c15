"""Idempotent, resumable file copies between buckets.

A move is a row with a source ``object_key`` and a unique ``dest_key``. Source and destination are
compared by digest to detect truncated or modified copies.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lesionlake.plans.joins import broadcast_within_limit, broadcast_size_expr
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.buckets import Bucket

IS_WRITTEN = "action IN ('added', 'replaced')"

_MOVE_COLUMNS = ("object_key", "dest_key")
_PENDING_MOVES_BYTES = broadcast_size_expr(
    "struct(object_key, dest_key, action)", where=IS_WRITTEN
)


class BucketLocation(NamedTuple):
    """A transfer source or destination: a bucket and the common key prefix that scans are limited to."""

    bucket: Bucket
    prefix: str = ""

    def digests(
        self, files: DataFrame, key_col: str, digest_col: str, reread: bool = False
    ) -> DataFrame:
        return self.bucket.digests(files, key_col, digest_col, self.prefix, reread)


def get_verified_moves(
    moves: DataFrame, source: BucketLocation, destination: BucketLocation
) -> DataFrame:
    """Return the moves whose source file still exists and matches the copy read back from storage."""
    copies = destination.digests(
        moves.select(*_MOVE_COLUMNS), "dest_key", "copy", reread=True
    )
    return (
        source.digests(copies, "object_key", "original")
        .filter("copy = original")
        .select(*_MOVE_COLUMNS)
    )


def _with_actions(
    plan: DataFrame, condition: str, source: BucketLocation, destination: BucketLocation
) -> tuple[DataFrame, int]:
    """Return the checkpointed plan with an ``action`` column, and the estimated broadcast size of the pending moves."""
    plan, pending_metrics = checkpoint_with_metrics(
        plan.selectExpr("*", f"IF({condition}, 'added', NULL) AS action"),
        size=_PENDING_MOVES_BYTES,
    )
    moves = broadcast_within_limit(
        plan.filter(IS_WRITTEN).select(*_MOVE_COLUMNS), pending_metrics["size"]
    )
    copies, copy_metrics = checkpoint_with_metrics(
        destination.digests(moves, "dest_key", "copy"), size=broadcast_size_expr()
    )
    # Hash source files only if there are existing copies to compare against.
    if copy_metrics["size"]:
        digest_pairs = source.digests(
            broadcast_within_limit(copies, copy_metrics["size"]),
            "object_key",
            "original",
        )
        comparisons = digest_pairs.selectExpr(
            "object_key", "IF(copy = original, 'unchanged', 'replaced') AS verdict"
        )
        joined = plan.join(comparisons, "object_key", "left")
        updated_plan = joined.selectExpr(
            "* EXCEPT (action, verdict)", "coalesce(verdict, action) AS action"
        )
        plan, pending_metrics = checkpoint_with_metrics(
            updated_plan, size=_PENDING_MOVES_BYTES
        )
    return plan, pending_metrics["size"]


def copy_files(
    plan: DataFrame, condition: str, source: BucketLocation, destination: BucketLocation
) -> DataFrame:
    """Copy the files in ``plan`` that match ``condition``.

    Returns the plan with an ``action`` for those files: ``added``, ``replaced``, ``unchanged`` (skipped because
    an identical copy exists) or ``failed``, with its ``error``. A failed copy does not stop the others.
    """
    plan, pending_bytes = _with_actions(plan, condition, source, destination)
    if not pending_bytes:
        return plan.selectExpr("*", "string(NULL) AS error")

    pending = plan.filter(IS_WRITTEN).selectExpr(
        *_MOVE_COLUMNS, "action = 'added' AS is_new"
    )
    failures = destination.bucket.copy_from(
        source.bucket, pending, source.prefix, pending_bytes
    ).toDF("dest_key", "error")
    results = plan.join(
        pending.join(failures, "dest_key").select("object_key", "error"),
        "object_key",
        "left",
    )
    return results.selectExpr(
        "* EXCEPT (action, error)", "nvl2(error, 'failed', action) AS action", "error"
    )
