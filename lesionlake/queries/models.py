"""Queries for feature preparation, classifier training and inference."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.scores import argmax
from lesionlake.imaging.extractors import Extractor
from lesionlake.jobs import scoring, training
from lesionlake.jobs.chain import upload_and_serve
from lesionlake.learning.classifier import Classifier
from lesionlake.learning.preparation import (
    Normaliser,
    explode_channels,
    global_average_pool,
)
from lesionlake.learning.training import (
    BEST_MODEL_FILE,
    TrainingSettings,
    build_history_table,
)
from lesionlake.plans.scratch import scratch_folder
from lesionlake.queries import inputs
from lesionlake.queries.inputs import CHANNELS
from lesionlake.sources.class_folders import Tree
from lesionlake.sources.tables import empty_dataframe, read_table

EPOCHS_BEFORE_STOP = 3
SMALL_INPUT_SIZE = (96, 128)

_VALIDATED_SCHEMA = (
    "path string, class_name string, predicted_class string, confidence double"
)
_SCORED_SCHEMA = "path string, class_name string, status string, predicted_class string, confidence double, feature_mean double"
_RELABELLED_SCHEMA = (
    "image_id string, label int, split string, prediction int, confidence double, "
    "reloaded_prediction int, reloaded_confidence double"
)

_MAPS_SQL = """
FROM feature_maps WHERE height > 0 AND width > 0 AND len(activations) = 16::HUGEINT * height * width
AND len([a FOR a IN activations IF isfinite(a)]) = len(activations)"""


def _read_pooled_features(spark: SparkSession, folder: str) -> DataFrame:
    return global_average_pool(
        read_table(spark, folder, "feature_maps").drop("label"), CHANNELS
    )


def _read_split_features(spark: SparkSession, folder: str) -> DataFrame:
    return training.split_feature_maps(
        read_table(spark, folder, "feature_maps"), CHANNELS
    )


def global_avg_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-channel mean of each stored feature map."""
    return explode_channels(_read_pooled_features(spark, folder), "image_id")


GLOBAL_AVG_POOL_SQL = f"""
SELECT image_id, ((position - 1) % 16)::INT AS channel, avg(activation::DOUBLE) AS value
FROM (SELECT image_id, unnest(activations) AS activation, generate_subscripts(activations, 1) AS position
      FROM ({_MAPS_SQL}))
GROUP BY ALL"""


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the pooled features of all splits using statistics from the training split only."""
    features = _read_split_features(spark, folder)
    normaliser = Normaliser.fit(features.filter("split = 'training'"), CHANNELS)
    standardized = explode_channels(normaliser.transform(features), "image_id", "split")
    return standardized.selectExpr("image_id", "channel", "split", "value")


STANDARDIZE_FEATURES_SQL = f"""
WITH splits AS (
    SELECT image_id, CASE WHEN label IS NULL THEN 'unlabelled'
                          WHEN row_number() OVER (peers ORDER BY image_id) <= count(*) OVER peers // 5 THEN 'validation'
                          ELSE 'training' END AS split
    FROM ({_MAPS_SQL}) WINDOW peers AS (PARTITION BY label)),
features AS (
    SELECT *, if(split = 'training', value, NULL) AS seen FROM ({GLOBAL_AVG_POOL_SQL}) JOIN splits USING (image_id))
SELECT image_id, channel, split,
       if(min(seen) OVER c < max(seen) OVER c, (value - avg(seen) OVER c) / stddev_samp(seen) OVER c, 0) AS value
FROM features WINDOW c AS (PARTITION BY channel)"""


def predict_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Predict class probabilities for each stored feature map using the saved classifier head."""
    head = inputs.load_saved_head(spark, folder)
    head.require_inputs(CHANNELS)
    scored = head.transform(_read_pooled_features(spark, folder)).selectExpr(
        "*", f"{argmax('probabilities')} AS prediction"
    )
    class_scores = scored.selectExpr(
        "image_id",
        "prediction",
        "posexplode(probabilities) AS (class_index, probability)",
    )
    return class_scores.selectExpr(
        "image_id",
        "class_index",
        "probability",
        "class_index = prediction AS is_predicted",
    )


def score_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every image in the landing zone with the saved network, and write the predictions."""
    network = inputs.load_saved_extractor(spark, folder), inputs.load_saved_head(
        spark, folder
    )
    scored = scoring.score_raw_images(
        inputs.raw_bucket(spark, folder), *network, scratch_folder(spark, "predictions")
    )
    return scored.drop("feature_mean")


def train_head(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on the stored feature maps with early stopping, and return the training history."""
    run = training.train_on_features(
        _read_split_features(spark, folder), scratch_folder(spark, "model")
    )
    return build_history_table(spark, run).drop(
        "attempt", "learning_rate", "start_val_loss", "auc"
    )


def resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train for three epochs, resume from the checkpoint, and return the history of both attempts."""
    features = _read_split_features(spark, folder)
    model_folder = scratch_folder(spark, "model")
    training.train_on_features(
        features, model_folder, TrainingSettings(epochs=EPOCHS_BEFORE_STOP)
    )
    run = training.train_on_features(features, model_folder)
    return build_history_table(spark, run).selectExpr(
        "epoch", "attempt", "start_val_loss", "val_loss", "n_validation"
    )


def save_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier, then score all feature maps with both the in-memory model and the reloaded one."""
    features = _read_split_features(spark, folder)
    model_folder = scratch_folder(spark, "model")
    run = training.train_on_features(features, model_folder)
    if run is None:
        return empty_dataframe(spark, _RELABELLED_SCHEMA)
    reloaded = Classifier.load(spark, f"{model_folder}/{BEST_MODEL_FILE}")
    return reloaded.predict(run.classifier.predict(features), prefix="reloaded_").drop(
        "features"
    )


def extract_pretrained_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write pooled features from the user's pretrained network for each class-folder image; null if undecodable."""
    images = Tree(inputs.training_bucket(spark, folder), inputs.CLASS_FOLDERS)
    extractor = inputs.load_pretrained_extractor(spark, folder)
    features = scoring.write_class_features(
        images, extractor, scratch_folder(spark, "features")
    )
    return features.selectExpr(
        "example_id AS path", "class_name", "target AS class_index", "split", "features"
    )


def _train(
    spark: SparkSession, folder: str, extractor: Extractor
) -> training.ImageRun | None:
    bucket = inputs.training_bucket(spark, folder)
    images = Tree(bucket, inputs.CLASS_FOLDERS)
    metadata = Tree(bucket, inputs.CSV_TREE)
    return training.train_on_images(
        images, metadata, extractor, inputs.empty_store(spark)
    )


def train_image_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job on the class folders, and return the prediction for each validation image."""
    run = _train(spark, folder, inputs.load_saved_extractor(spark, folder))
    return (
        run.validation.drop("label", "prediction")
        if run
        else empty_dataframe(spark, _VALIDATED_SCHEMA)
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train with the user's pretrained network at 96 x 128, then score camera images using only the saved artifacts."""
    run = _train(
        spark, folder, inputs.load_pretrained_extractor(spark, folder, SMALL_INPUT_SIZE)
    )
    if run is None:
        return empty_dataframe(spark, _SCORED_SCHEMA)
    camera_images = Tree(
        inputs.read_table_bucket(spark, folder, "camera_files"), inputs.CLASS_FOLDERS
    )
    return scoring.score_class_folders(
        spark, run.model_folder, camera_images, scratch_folder(spark, "predictions")
    )


def upload_to_served_model(spark: SparkSession, folder: str) -> DataFrame:
    """Upload, clean, train and publish, then return the served model's statistics labelled with diagnosis names."""
    source = inputs.upload_source(spark, folder)
    data_bucket = inputs.create_empty_bucket(spark)
    return upload_and_serve(
        source,
        data_bucket,
        inputs.empty_store(spark),
        inputs.load_saved_extractor(spark, folder),
    )
