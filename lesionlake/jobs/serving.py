"""Resolve the model store's current run and serve its health status, statistics and metadata."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lesionlake.operators import runs
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.folder_bucket import open_bucket
from lesionlake.sources.model_store import ModelStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServedRun:
    """A snapshot of one run's reports, so that results stay consistent even if the store changes later."""

    run_id: str | None
    documents: DataFrame
    loaded: bool

    @classmethod
    def from_documents(cls, documents_df: DataFrame, run_id: str | None) -> "ServedRun":
        snapshot_df, checks = checkpoint_with_metrics(
            documents_df, loads=runs.IS_LOADABLE, has_summary=runs.HAS_SUMMARY
        )
        if not checks["loads"]:
            log.warning(
                "No run is loaded: the pointer names %r, which lacks valid metrics or a class mapping",
                run_id,
            )
        elif not checks["has_summary"]:
            log.info("Run %s has no metadata summary; going on without it", run_id)
        return cls(run_id, snapshot_df, checks["loads"])

    @classmethod
    def from_store(cls, store: ModelStore) -> "ServedRun":
        run_id = store.current_run_id()
        return cls.from_documents(store.documents_of(run_id), run_id)

    def reload(self, store: ModelStore) -> "ServedRun":
        """Return the store's current run. If it is not loadable, keep the already loaded run, if any."""
        current_run = self.from_store(store)
        return current_run if current_run.loaded or not self.loaded else self

    def health(self) -> DataFrame:
        return runs.health(self.documents, self.run_id)

    def statistics(self) -> DataFrame:
        """Return one row of statistics per class, or no rows if no run is loaded."""
        return runs.extract_class_statistics(self.documents)

    def info(self) -> DataFrame:
        """Return one row describing the run, or no rows if no run is loaded."""
        return runs.describe_runs(self.documents)


def load_current_run(spark: SparkSession, location: str) -> ServedRun:
    """Load the current run from the model store at ``location``."""
    return ServedRun.from_store(ModelStore(open_bucket(spark, location)))
