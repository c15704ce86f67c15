"""Batch and streaming readers for a dataset folder's Parquet tables, plus basic table writers."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from lesionlake.functions.expressions import literal, named_columns

log = logging.getLogger(__name__)

SCHEMAS = {
    # Directory trees, one row per file. Null content means the file is unreadable.
    "upload_files": "path string, modified_at timestamp, content binary",
    "raw_objects": "object_key string, modified_at timestamp, content binary",
    "training_files": "path string, modified_at timestamp, content binary",
    "camera_files": "path string, modified_at timestamp, content binary",
    "model_objects": "object_key string, modified_at timestamp, body string",
    "imported_model_objects": "object_key string, modified_at timestamp, body string",
    # The metadata feed. row_id gives the arrival order.
    "raw_metadata": (
        "row_id bigint, lesion_id string, image_id string, dx string, dx_type string, age double, "
        "sex string, localization string, notes string, recorded_at timestamp"
    ),
    # Decoded RGB images, feature maps from a frozen network, saved layer weights and complete ONNX models.
    "bitmaps": "image_id string, height int, width int, pixels binary",
    "feature_maps": "image_id string, label int, height int, width int, activations array<float>",
    "network_weights": "layer string, n_in int, n_out int, kernel array<float>, bias array<float>",
    "pretrained_networks": "network string, onnx binary",
    # Predictions per training run, ground-truth labels, training logs and the run pointer's version history.
    "predictions": "run_id string, image_id string, probabilities array<float>, scored_at timestamp",
    "reviewed_images": "image_id string, label int",
    "epoch_log": (
        "log_id bigint, run_id string, epoch int, loss double, accuracy double, auc double, "
        "val_loss double, val_accuracy double, val_auc double, logged_at timestamp"
    ),
    "pointer_writes": "version_id bigint, written_at timestamp, body string",
}

# Process backlogs in size-bounded micro-batches, and accept late-arriving files regardless of age.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 << 30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT blank.* FROM (SELECT from_json(NULL, {literal(ddl)}) AS blank) WHERE false"
    )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and read it back. Never overwrites an existing table."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_error_report(errors_df: DataFrame, location: str, description: str) -> int:
    """Write errors as JSON Lines to a new folder, log its location and return the error count."""
    observation = Observation()
    errors_df.observe(observation, *named_columns(n_rows="count(*)")).write.json(
        location
    )
    n_rows = observation.get["n_rows"]
    log.log(
        logging.WARNING if n_rows else logging.INFO,
        "%s: %d, listed in %s",
        description,
        n_rows,
        location,
    )
    return n_rows
