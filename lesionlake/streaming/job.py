"""Shared structure for streaming jobs: an input stream, a micro-batch handler and a target table.

No watermarks are used, because late rows must never be dropped. A batch replayed after a restart
either repeats an idempotent upsert or is skipped based on its batch ID.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lesionlake.functions.expressions import named_columns
from lesionlake.plans.joins import broadcast_if_small
from lesionlake.session import FILE_ROW_DEFAULTS, STREAM_DEFAULTS, apply_defaults
from lesionlake.sources.keyed_table import KeyedTable

# PySpark initializes its callback server lazily, which is not thread-safe when jobs start concurrently.
_registering_callback = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job that keeps ``table`` up to date. Its checkpoint is stored with the table, so a new job resumes from it."""

    updates: DataFrame
    table: KeyedTable
    apply: Callable[[DataFrame, int], object]

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query in the background, with optional trigger settings such as ``processingTime="1 minute"``."""
        apply_defaults(self.updates.sparkSession, FILE_ROW_DEFAULTS | STREAM_DEFAULTS)
        with _registering_callback:
            writer = self.updates.writeStream.outputMode("update").foreachBatch(
                self.apply
            )
        writer = writer.option("checkpointLocation", f"{self.table.location}/progress")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def materialize_aggregate(
    aggregate_df: DataFrame, location: str, *keys: str, delete_where: str = "false"
) -> StreamJob:
    """Materialize a streaming aggregate as a table. Each batch upserts only the groups it updated."""
    table = KeyedTable(aggregate_df.sparkSession, location, aggregate_df.schema, keys)
    return StreamJob(
        aggregate_df, table, lambda batch_df, _: table.upsert(batch_df, delete_where)
    )


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    return batch_id <= table.last_commit().batch_id


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, *keys: str
) -> DataFrame:
    """Semi-join stored rows to a batch's distinct keys. For a small batch, they are scanned but not shuffled."""
    return stored_df.join(
        broadcast_if_small(batch_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def merge_with_stored(
    partials_df: DataFrame, table: KeyedTable, **aggregates: str
) -> DataFrame:
    """Aggregate a batch's rows together with the table's rows for the same keys."""
    if table.last_commit().changes:
        partials_df = partials_df.union(
            filter_by_batch_keys(table.read(), partials_df, *table.keys).select(
                *partials_df.columns
            )
        )
    return partials_df.groupBy(*table.keys).agg(*named_columns(**aggregates))
