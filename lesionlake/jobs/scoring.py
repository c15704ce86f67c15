"""Batch inference and feature extraction on images, using frozen networks and saved classifiers."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions import paths
from lesionlake.imaging.decoding import decode_images
from lesionlake.imaging.extractors import Extractor
from lesionlake.imaging.features import classify_files, with_features
from lesionlake.imaging.saved_model import ImageModel
from lesionlake.jobs.training import split_class_files
from lesionlake.learning.classifier import Classifier
from lesionlake.operators.manifest import IS_RAW_IMAGE, filter_raw_images
from lesionlake.plans.tasks import repartition_if_small
from lesionlake.sources.buckets import Bucket
from lesionlake.sources.class_folders import Tree
from lesionlake.sources.folder_bucket import open_bucket
from lesionlake.sources.tables import write_table


def score_raw_images(
    bucket: Bucket, extractor: Extractor, classifier: Classifier, output_path: str
) -> DataFrame:
    """Classify all landing zone images, labelled or not, and write a new table. Bad files are marked ``invalid``."""
    files_df = filter_raw_images(
        bucket.objects(paths.RAW_IMAGES_PREFIX, IS_RAW_IMAGE)
    ).select("object_key", "image_id", "content")
    return write_table(
        classify_files(
            repartition_if_small(files_df, "object_key"), extractor, classifier
        ),
        output_path,
    )


def score_class_folders(
    spark: SparkSession, model_path: str, images: Tree | str, output_path: str
) -> DataFrame:
    """Classify the images in class folders using only the model saved at ``model_path``, and write a new table."""
    images = (
        Tree(open_bucket(spark, images, must_exist=True))
        if isinstance(images, str)
        else images
    )
    files_df = repartition_if_small(
        images.read_images().select("path", "class_name", "content"), "path"
    )
    scored_df = classify_files(files_df, *ImageModel.load(spark, model_path))
    return write_table(
        scored_df.withColumnRenamed("prediction", "predicted_class"), output_path
    )


def write_class_features(
    images: Tree, extractor: Extractor, output_path: str
) -> DataFrame:
    """Write each class-folder image's pooled features to a new table, as examples for ``fit_classifier``.

    Multiple heads can then be trained without rerunning the network. Undecodable files get null features.
    """
    files_df, _ = split_class_files(images)
    features_df = with_features(decode_images(files_df, extractor.size), extractor)
    examples_df = features_df.selectExpr(
        "path AS example_id", "class_name", "class_index AS target", "split", "features"
    )
    return write_table(examples_df, output_path)
