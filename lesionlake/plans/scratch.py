"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import functools
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from lesionlake.functions.expressions import named_columns
from lesionlake.sources.filesystem import qualify

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders_in_use: dict[str, str] = {}
_setup_lock = threading.Lock()


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="lesionlake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        app_id = sc.applicationId
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or _folders_in_use.get(app_id)
            or sc.getCheckpointDir()
        )
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
                )
            folder = f"file:{_local_temp_folder().name}"
        if _folders_in_use.get(app_id) != folder:
            # Spark applies this setting automatically only if it was set at application startup.
            if not (sc.getCheckpointDir() or "").startswith(qualify(spark, folder)):
                sc.setCheckpointDir(folder)
            _folders_in_use[app_id] = folder
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder URI under the shared folder."""
    return f"{qualify(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it is computed only once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, *named_columns(**aggregates)))
    return checkpointed, observation.get
