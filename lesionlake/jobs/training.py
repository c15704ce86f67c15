"""Train a classifier, from class folders of images or from stored feature maps."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions import scores
from lesionlake.functions.expressions import array, literal
from lesionlake.imaging.decoding import decode_images
from lesionlake.imaging.extractors import Extractor
from lesionlake.imaging.features import with_augmented_features, with_features
from lesionlake.imaging.saved_model import ImageModel
from lesionlake.jobs.publishing import build_evaluation_reports
from lesionlake.learning.preparation import global_average_pool
from lesionlake.learning.training import (
    TrainingRun,
    TrainingSettings,
    collect_classes,
    fit_classifier,
    build_history_table,
)
from lesionlake.operators import splits
from lesionlake.operators.class_metrics import count_confusion_cells
from lesionlake.operators.summary import build_summary_document, compute_summary_entries
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.plans.joins import broadcast_if_small, lookup_join
from lesionlake.plans.scratch import checkpoint
from lesionlake.plans.tasks import repartition_if_small
from lesionlake.sources.class_folders import Tree, filter_class_images, index_classes
from lesionlake.sources.csv_tree import CsvTree, read_csv_tree
from lesionlake.sources.filesystem import timestamped_name
from lesionlake.sources.folder_bucket import open_bucket
from lesionlake.sources.model_store import SUMMARY, ModelStore
from lesionlake.sources.tables import write_error_report

log = logging.getLogger(__name__)


class ImageRun(NamedTuple):
    """A completed training run. ``validation`` holds each validation ``path`` with its true and predicted class."""

    run_id: str
    model_folder: str
    training: TrainingRun
    validation: DataFrame


def load_csv_tree(metadata: Tree, report_folder: str) -> CsvTree:
    """Read all CSV files in a directory tree, and report each skipped file with the reason."""
    tree = read_csv_tree(*metadata)
    write_error_report(tree.skipped, report_folder, "Skipped CSV files")
    return tree


def build_summary_report(entries_df: DataFrame, run_id: str) -> DataFrame:
    """Build a model store document from ``compute_summary_entries`` output. Empty if there was no metadata."""
    return build_summary_document(entries_df).selectExpr(
        f"{literal(run_id)} AS run_id", f"'{SUMMARY}' AS document", "body"
    )


def split_class_files(
    images: Tree, validation_share: float = splits.VALIDATION_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return each image's ``path``, ``class_name``, ``class_index``, ``split`` and ``content``, and all class names.

    Only file names are sorted. Files are joined to a lookup with one row per class to avoid shuffling their content.
    """
    listing_df = images.current_keys()
    split_keys = ("class_name", splits.IMAGE_ORDER)
    classes_df, boundaries_df, n_images = run_concurrently(
        images.bucket.spark,
        lambda: index_classes(listing_df, images.prefix),
        lambda: splits.find_split_boundaries(
            filter_class_images(listing_df, images.prefix),
            *split_keys,
            validation_share,
        ),
        filter_class_images(listing_df, images.prefix).count,
    )
    class_lookup_df = broadcast_if_small(
        classes_df.join(boundaries_df, "class_name", "left")
    )
    files_df = lookup_join(
        repartition_if_small(images.read_images(), "path", n_images),
        class_lookup_df,
        "class_name",
    )
    split_expr = f"{splits.split_at_boundary(*split_keys)} AS split"
    return files_df.selectExpr(
        "path", "class_name", "class_index", split_expr, "content"
    ), classes_df.select("class_name")


def _fit_to_images(
    images: Tree,
    extractor: Extractor,
    store: ModelStore,
    run_id: str,
    settings: TrainingSettings,
    validation_share: float,
) -> ImageRun | None:
    model_folder = f"{store.run_folder(run_id)}/model"
    files_df, classes_df = split_class_files(images, validation_share)
    class_names = collect_classes(classes_df, settings)
    files_df = files_df.selectExpr(
        "path AS example_id", "class_index AS target", "split", "content"
    )
    # Checkpoint so files are read and decoded only once. The stored images are no larger than the network's input.
    decoded_df = checkpoint(decode_images(files_df, extractor.size).drop("format"))
    examples_df = checkpoint(
        with_features(decoded_df, extractor).drop("height", "width")
    )
    undecodable_df = examples_df.filter("features IS NULL").selectExpr(
        "example_id AS path", "split"
    )
    write_error_report(
        undecodable_df,
        store.bucket.report_folder("undecodable_images"),
        "Undecodable images",
    )
    examples_df = examples_df.filter("features IS NOT NULL")

    def build_augmented_views(epochs: Sequence[int]) -> DataFrame:
        training_df = decoded_df.filter("split = 'training' AND pixels IS NOT NULL")
        augmented_df = with_augmented_features(
            training_df, extractor, "example_id", epochs, settings.seed
        )
        return augmented_df.select("example_id", "target", "epoch", "features")

    run = fit_classifier(
        examples_df, class_names, model_folder, settings, build_augmented_views
    )
    if run is None:
        return None
    ImageModel(extractor, run.classifier).save(images.bucket.spark, model_folder)
    class_names_expr = array(map(literal, class_names))
    prediction_expr = scores.argmax("probabilities")
    validation_df = run.classifier.transform(
        examples_df.filter("split = 'validation'")
    ).selectExpr(
        "example_id AS path",
        f"{class_names_expr}[target] AS class_name",
        f"{class_names_expr}[{prediction_expr}] AS predicted_class",
        f"{scores.confidence('probabilities')} AS confidence",
        "target AS label",
        f"{prediction_expr} AS prediction",
    )
    return ImageRun(run_id, model_folder, run, checkpoint(validation_df))


def train_on_images(
    images: Tree,
    metadata: Tree | None,
    extractor: Extractor,
    store: ModelStore,
    run_id: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    validation_share: float = splits.VALIDATION_FRACTION,
) -> ImageRun | None:
    """Fit a classifier on frozen features of the images in class folders, and save it with its reports as a run.

    Training images get a new augmented view in every epoch. Validation images and metadata are never used for
    fitting; the metadata is only summarised. Pass the id of an interrupted run to resume it. The model store's
    pointer is not updated. Returns ``None``, and writes no report, if the images are insufficient for training.
    """
    spark, run_id = images.bucket.spark, run_id or timestamped_name()
    run, summary_df = run_concurrently(
        spark,
        lambda: _fit_to_images(
            images, extractor, store, run_id, settings, validation_share
        ),
        lambda: metadata
        and compute_summary_entries(
            load_csv_tree(metadata, store.bucket.report_folder("skipped_csv"))
        ),
    )
    if run is None:
        return None
    confusion_df = count_confusion_cells(
        run.validation.selectExpr(f"{literal(run_id)} AS run_id", "label", "prediction")
    )
    history_json_expr = "to_json(sort_array(collect_list(struct(*))))"
    history_df = build_history_table(spark, run.training).selectExpr(
        literal(run_id), "'history'", history_json_expr
    )
    documents_df = build_evaluation_reports(
        confusion_df, run.training.classifier.classes
    ).union(history_df)
    store.write_documents(
        documents_df
        if summary_df is None
        else documents_df.union(build_summary_report(summary_df, run_id))
    )
    log.info(
        "Stored run %s, whose best epoch is %s",
        run_id,
        run.training.records[run.training.best_epoch - 1],
    )
    return run


def train_on_folders(
    spark: SparkSession,
    images: str,
    metadata: str | None,
    extractor: Extractor,
    store: str,
    prefix: str = "",
    **options,
) -> ImageRun | None:
    """Run ``train_on_images`` given the paths of the class folders, the CSV tree and the model store."""
    return train_on_images(
        Tree(open_bucket(spark, images, must_exist=True), prefix),
        Tree(open_bucket(spark, metadata)) if metadata else None,
        extractor,
        ModelStore(open_bucket(spark, store)),
        **options,
    )


def split_feature_maps(
    maps_df: DataFrame,
    n_channels: int,
    validation_share: float = splits.VALIDATION_FRACTION,
) -> DataFrame:
    """Pool the valid maps into ``features`` and split them, stratified by ``label`` and ordered by ``image_id``."""
    features_df = checkpoint(global_average_pool(maps_df, n_channels))
    split_keys = ("label", ["image_id"])
    joined_df = lookup_join(
        features_df,
        broadcast_if_small(
            splits.find_split_boundaries(features_df, *split_keys, validation_share)
        ),
        "label",
    )
    return joined_df.selectExpr(
        *features_df.columns, f"{splits.split_at_boundary(*split_keys)} AS split"
    )


def train_on_features(
    features_df: DataFrame,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun | None:
    """Fit a classifier on ``split_feature_maps`` output, or resume the run in ``model_folder``. Each label is a class."""
    labelled_df = features_df.filter("label IS NOT NULL")
    labels = collect_classes(labelled_df.select("label").distinct(), settings)
    target_expr = f"int(array_position(CAST({array(labels)} AS ARRAY<INT>), label) - 1)"
    examples_df = labelled_df.selectExpr(
        "image_id AS example_id", f"{target_expr} AS target", "split", "features"
    )
    return fit_classifier(examples_df, labels, model_folder, settings)
