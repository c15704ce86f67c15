"""Compute feature vectors and predictions in the stage that reads the images, so pixel data is never shuffled."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from lesionlake.functions.expressions import array
from lesionlake.imaging import pixels
from lesionlake.imaging.augmentation import sample_warp_params
from lesionlake.imaging.decoding import decode_images
from lesionlake.imaging.extractors import INFERENCE_BATCH_SIZE, Extractor, TileExtractor
from lesionlake.imaging.java_functions import register_java_udf
from lesionlake.imaging.pictures import OutputSpec, Pictures
from lesionlake.learning.classifier import Classifier
from lesionlake.operators.splits import SEED
from lesionlake.plans.tasks import with_computed_columns


def _map_features(
    images_df: DataFrame,
    extractor: Extractor,
    func: Callable[[np.ndarray], tuple],
    schema: str,
) -> DataFrame:
    """Extract features in batches and replace ``pixels`` with the result of applying ``func`` to each vector."""

    def map_batch(rows: Sequence[tuple[int, int, bytes | None]]) -> list[tuple | None]:
        images = [
            np.frombuffer(content, np.uint8).reshape(*size, 3)
            for *size, content in rows
            if content
        ]
        results = map(func, extractor.features(images))
        return [next(results) if content else None for *_, content in rows]

    return with_computed_columns(
        images_df,
        map_batch,
        ["height", "width", "pixels"],
        schema,
        ["pixels"],
        INFERENCE_BATCH_SIZE,
    )


def with_features(images_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Replace ``pixels`` with each image's pooled ``features``, without augmentation."""
    return _map_features(
        images_df, extractor, lambda features: (features,), "features array<double>"
    )


def with_augmented_features(
    images_df: DataFrame,
    extractor: Extractor,
    key: str,
    epochs: Sequence[int],
    seed: int = SEED,
) -> DataFrame:
    """Return one row per image and ``epoch`` with the ``features`` of that epoch's augmented view.

    The views match ``augmentation.augment_images``, in single precision. The tile extractor runs in the JVM
    while each view is sampled. For other extractors, each image is transferred to Python once for all epochs.
    """
    if isinstance(extractor, TileExtractor):
        spark = images_df.sparkSession
        pool_udf = register_java_udf(
            spark,
            "lesionlake_tile_features",
            "TrainingView$TileFeatures",
            "array<double>",
        )
        view_args = f"struct(height, width, pixels, {extractor.size[0]}, {extractor.size[1]}), {sample_warp_params(key, 'epoch', seed)}"
        features_expr = f"IF(pixels IS NULL, NULL, {pool_udf}({view_args}, X'{extractor.packed_layer().hex()}')) AS features"
        return images_df.selectExpr(
            "*", f"explode({array(epochs)}) AS epoch"
        ).selectExpr("* EXCEPT (pixels)", features_expr)

    def extract_view_features(image: np.ndarray, row: dict) -> np.ndarray:
        resampler = pixels.Resampler(image)
        return np.stack(
            extractor.pool(
                resampler.warp(**params, dtype=np.float32) for params in row["_draws"]
            )
        )

    epochs_expr = array(epochs)
    with_params_df = images_df.selectExpr(
        "*",
        f"transform({epochs_expr}, epoch -> {sample_warp_params(key, 'epoch', seed)}) AS _draws",
    )
    pipeline = (
        Pictures(with_params_df)
        .resize(extractor.size)
        .then(extract_view_features, "_draws")
    )
    features_df = pipeline.select(
        OutputSpec("_views array<array<double>>", lambda features: (list(features),))
    )
    return features_df.selectExpr(
        "* EXCEPT (_draws, _views)",
        f"inline(arrays_zip({epochs_expr}, _views)) AS (epoch, features)",
    )


def classify_files(
    files_df: DataFrame, extractor: Extractor, classifier: Classifier
) -> DataFrame:
    """Replace ``content`` with a ``status`` (``scored`` or ``invalid``) and the classifier's prediction columns.

    The ``feature_mean`` column helps detect data drift relative to the training images.
    """
    classifier.require_inputs(extractor.n_features)

    def classify(features: np.ndarray) -> tuple[np.ndarray, float]:
        # Score images individually: floating-point rounding in a batched matrix product depends on the other rows.
        return classifier.probabilities(features), features.mean()

    output_schema = "probabilities array<double>, feature_mean double"
    return _map_features(
        decode_images(files_df, extractor.size), extractor, classify, output_schema
    ).selectExpr(
        "* EXCEPT (format, height, width, probabilities, feature_mean)",
        "nvl2(probabilities, 'scored', 'invalid') AS status",
        *classifier.verdict("probabilities"),
        "feature_mean",
    )
