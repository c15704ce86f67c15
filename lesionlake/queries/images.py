"""Image queries. Each applies a processing step to every pixel and returns a compact summary of the result."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.expressions import array, struct
from lesionlake.imaging import pictures
from lesionlake.imaging.augmentation import AUGMENTATION_RANGES, augment_images
from lesionlake.imaging.decoding import decode_images
from lesionlake.imaging.features import with_features
from lesionlake.imaging.pictures import Pictures
from lesionlake.learning.preparation import explode_channels
from lesionlake.plans.tasks import repartition_if_small
from lesionlake.queries.inputs import (
    CLASS_FOLDERS,
    load_saved_extractor,
    training_bucket,
)
from lesionlake.sources.class_folders import Tree
from lesionlake.sources.tables import read_table

PREVIEW_EPOCHS = range(1, 4)


def _read_bitmaps(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        pictures.filter_valid_images(read_table(spark, folder, "bitmaps")), "image_id"
    )


def _warp_at_range_limits(bitmaps: DataFrame, *param_names: str) -> DataFrame:
    """Warp images with every combination of the parameters' augmentation bounds, reported as percentages."""
    param_grid = itertools.product(
        *(
            [
                (f"{name}_pct", f"{100 * bound:.0f}")
                for bound in AUGMENTATION_RANGES[name]
            ]
            for name in param_names
        )
    )
    with_percentages = bitmaps.selectExpr(
        "*", f"inline({array(struct(**dict(params)) for params in param_grid)})"
    )
    with_fractions = with_percentages.selectExpr(
        "*", *(f"{name}_pct / 100 AS {name}" for name in param_names)
    )
    return (
        Pictures(with_fractions)
        .warp(*param_names)
        .select(pictures.MOMENTS)
        .drop("height", "width", *param_names)
    )


def image_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the class folders' files to RGB. JPEGs get no digest, since their low-order bits vary by decoder."""
    files = (
        Tree(training_bucket(spark, folder), CLASS_FOLDERS)
        .read_images()
        .select("path", "content")
    )
    decoded = Pictures(decode_images(repartition_if_small(files, "path"))).select(
        pictures.COLOURS
    )
    return decoded.selectExpr(
        "path",
        "coalesce(format, 'invalid') AS format",
        "* EXCEPT (path, format, pixel_sha256)",
        "IF(format = 'jpeg', NULL, pixel_sha256) AS pixel_sha256",
    )


def image_resize(spark: SparkSession, folder: str) -> DataFrame:
    """Resize each image to 224 x 224 using nearest-neighbour interpolation."""
    resized = Pictures(_read_bitmaps(spark, folder)).resize().select(pictures.DIGEST)
    return resized.withColumnsRenamed(
        {"height": "source_height", "width": "source_width"}
    )


def image_rescale(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess each image for validation: resize it and rescale pixel values to [0, 1]."""
    return (
        Pictures(_read_bitmaps(spark, folder))
        .resize()
        .rescale()
        .select(pictures.RANGE)
        .drop("height", "width")
    )


def image_rotate(spark: SparkSession, folder: str) -> DataFrame:
    """Rotate each image about its centre to both bounds of the augmentation range."""
    with_angles = _read_bitmaps(spark, folder).selectExpr(
        "*", f"explode({array(map(int, AUGMENTATION_RANGES['angle']))}) AS angle"
    )
    return (
        Pictures(with_angles)
        .warp("angle")
        .select(pictures.MOMENTS)
        .drop("height", "width")
    )


def image_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Shift each image along both axes to the bounds of the augmentation range."""
    return _warp_at_range_limits(_read_bitmaps(spark, folder), "shift_y", "shift_x")


def image_zoom(spark: SparkSession, folder: str) -> DataFrame:
    """Zoom each image to the bounds of the augmentation range, independently per axis."""
    return _warp_at_range_limits(_read_bitmaps(spark, folder), "zoom_y", "zoom_x")


def image_flip(spark: SparkSession, folder: str) -> DataFrame:
    """Flip each image horizontally."""
    return (
        Pictures(_read_bitmaps(spark, folder))
        .mirror()
        .select(pictures.DIGEST)
        .drop("pixel_sum")
    )


def image_augment(spark: SparkSession, folder: str) -> DataFrame:
    """Augment each image for the first three epochs and summarise the results with the sampled parameters."""
    augmented = augment_images(_read_bitmaps(spark, folder), "image_id", PREVIEW_EPOCHS)
    return augmented.select(pictures.MOMENTS).drop("height", "width")


def extract_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the frozen tile feature extractor on each image and pool its output per channel."""
    return explode_channels(
        with_features(
            _read_bitmaps(spark, folder), load_saved_extractor(spark, folder)
        ),
        "image_id",
    )
