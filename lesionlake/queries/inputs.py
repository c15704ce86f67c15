"""Shared query helpers for reading a dataset folder's tables and creating scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.imaging.extractors import OnnxExtractor, TileExtractor
from lesionlake.imaging.pixels import INPUT_SIZE
from lesionlake.learning.classifier import Classifier
from lesionlake.operators.evaluation import get_valid_pairs
from lesionlake.plans.scratch import scratch_folder
from lesionlake.sources.buckets import PackedBucket, TableBucket
from lesionlake.sources.filesystem import resolve, write_file
from lesionlake.sources.folder_bucket import FolderBucket
from lesionlake.sources.model_store import ModelStore
from lesionlake.sources.stored_rows import with_row_location
from lesionlake.sources.tables import read_table

# Path prefixes of the images and CSV files in training_files.
CLASS_FOLDERS = "train/"
CSV_TREE = "csv/"

# Prediction classes and the number of channels in a stored feature map.
CLASS_NAMES = ("0", "1", "2", "3", "4", "5", "6")
N_CLASSES = len(CLASS_NAMES)
CHANNELS = 16

# Spark config key for the ONNX model path, and the pretrained_networks row to fall back to when it is unset.
NETWORK_SETTING = "spark.lesionlake.network"
BASE_NETWORK = "base"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_metadata")


def read_table_bucket(
    spark: SparkSession, folder: str, name: str, where: str = "true"
) -> TableBucket:
    files = read_table(spark, folder, name)
    return TableBucket(with_row_location(files).filter(where), files.columns[0])


def upload_source(spark: SparkSession, folder: str) -> TableBucket:
    return read_table_bucket(spark, folder, "upload_files")


def raw_bucket(spark: SparkSession, folder: str, where: str = "true") -> TableBucket:
    return read_table_bucket(spark, folder, "raw_objects", where)


def training_bucket(spark: SparkSession, folder: str) -> TableBucket:
    return read_table_bucket(spark, folder, "training_files")


def load_saved_extractor(spark: SparkSession, folder: str) -> TileExtractor:
    return TileExtractor.load(read_table(spark, folder, "network_weights"))


def load_pretrained_extractor(
    spark: SparkSession, folder: str, size: tuple[int, int] = INPUT_SIZE
) -> OnnxExtractor:
    """Load the ONNX model set in the Spark config, falling back to the dataset's base network."""
    model_path = spark.conf.get(NETWORK_SETTING, None)
    if not model_path:
        network_row = (
            read_table(spark, folder, "pretrained_networks")
            .filter(f"network = '{BASE_NETWORK}'")
            .first()
        )
        if network_row is None:
            raise ValueError(
                f"Supply a network, as {BASE_NETWORK!r} in pretrained_networks or by {NETWORK_SETTING}"
            )
        model_path = f"{scratch_folder(spark, 'network')}/{OnnxExtractor.FILE_NAME}"
        write_file(*resolve(model_path), network_row.onnx)
    return OnnxExtractor.from_file(spark, model_path, size)


def load_saved_head(spark: SparkSession, folder: str) -> Classifier:
    return Classifier.from_weights(read_table(spark, folder, "network_weights"))


def read_evaluation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid predictions joined to their ground truth labels."""
    predictions, ground_truth = (
        read_table(spark, folder, name) for name in ("predictions", "reviewed_images")
    )
    return get_valid_pairs(predictions, ground_truth, N_CLASSES)


def create_empty_bucket(spark: SparkSession) -> PackedBucket:
    return PackedBucket(spark, scratch_folder(spark, "bucket"))


def create_scratch_copy(spark: SparkSession, folder: str) -> PackedBucket:
    """Create a scratch copy of the landing bucket that a query can safely modify."""
    return PackedBucket.copy_of(
        raw_bucket(spark, folder), scratch_folder(spark, "bucket")
    )


def empty_store(spark: SparkSession) -> ModelStore:
    return ModelStore(FolderBucket(spark, scratch_folder(spark, "store")))
