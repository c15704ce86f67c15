"""Reconcile class folders with the metadata used to populate them. Training does not perform this check."""

from pyspark.sql import DataFrame

from lesionlake.functions import paths
from lesionlake.functions.expressions import named_columns
from lesionlake.plans.joins import lookup_join
from lesionlake.sources.class_folders import label_to_folder_name


def get_diagnosis_names(mapping: DataFrame) -> DataFrame:
    """Return one ``dx_name`` per ``class_name`` from a label mapping that may have duplicate or conflicting entries."""
    entries = mapping.select(
        "dx_name", *named_columns(class_name=label_to_folder_name("dx_label"))
    ).dropna()
    return entries.groupBy("class_name").agg(*named_columns(dx_name="min(dx_name)"))


def compare_with_records(images: DataFrame, records: DataFrame) -> DataFrame:
    """Count the images per class whose metadata labels match the class, differ from it, conflict or are missing."""
    labels = records.select(
        "image_id", *named_columns(folder=label_to_folder_name("dx_label"))
    ).dropna()
    label_bounds = labels.groupBy("image_id").agg(
        *named_columns(lowest="min(folder)", highest="max(folder)")
    )
    files = images.select("class_name", *named_columns(image_id=paths.image_id("path")))
    counts = named_columns(
        n_images="count(*)",
        n_confirmed="count_if(lowest = highest AND lowest = class_name)",
        n_misfiled="count_if(lowest = highest AND lowest != class_name)",
        n_disputed="count_if(lowest != highest)",
        n_unrecorded="count_if(lowest IS NULL)",
    )
    return (
        lookup_join(files, label_bounds, "image_id").groupBy("class_name").agg(*counts)
    )
