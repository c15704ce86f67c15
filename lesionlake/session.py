"""SparkSession creation and default configuration for the jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Rows contain entire images, so the default batch size of 4096 would use gigabytes of memory.
FILE_ROW_DEFAULTS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}
# Use RocksDB because streaming state retains a record per image indefinitely and would exceed the executor heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each default applies only if neither the cluster nor the caller has set the key.
DEFAULTS = {
    **FILE_ROW_DEFAULTS,
    **STREAM_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "lesionlake", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` maps Spark config keys to values and overrides the defaults."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    existing_conf = SparkConf()
    defaults = {
        key: value for key, value in DEFAULTS.items() if not existing_conf.contains(key)
    }
    return builder.config(map={**defaults, **settings}).getOrCreate()


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply ``defaults`` to an existing session without overriding keys that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
