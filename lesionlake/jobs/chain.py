"""End-to-end pipeline: upload a folder, clean the data, train a model, publish the run and serve its statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import named_columns
from lesionlake.functions.paths import SORTED_IMAGES_PREFIX
from lesionlake.imaging.extractors import Extractor
from lesionlake.jobs.cleaning import TABLE, clean, read_label_mapping
from lesionlake.jobs.serving import ServedRun
from lesionlake.jobs.sorting import count_sorted_files
from lesionlake.jobs.training import train_on_images
from lesionlake.jobs.upload import upload
from lesionlake.sources.buckets import Bucket, WritableBucket
from lesionlake.sources.class_folders import Tree
from lesionlake.sources.csv_exports import EXPORT_COLUMNS
from lesionlake.sources.folder_bucket import FolderBucket
from lesionlake.sources.model_store import ModelStore
from lesionlake.sources.tables import empty_dataframe

DIAGNOSIS_STATS_SCHEMA = (
    "dx string, dx_label bigint, class_index int, n_files bigint, support bigint, "
    "precision double, recall double, accuracy double"
)


def upload_and_serve(
    source: Bucket,
    data_bucket: WritableBucket,
    store: ModelStore,
    extractor: Extractor,
    columns: Sequence[str] | None = EXPORT_COLUMNS,
    **train_kwargs,
) -> DataFrame:
    """Run the pipeline and return the served statistics by diagnosis. Each job reads only the previous job's output.

    Files that fail to upload are reported and skipped. If the remaining data is insufficient for training, nothing
    is published and the result is empty. ``train_kwargs`` are forwarded to ``train_on_images``.
    """
    spark = source.spark
    upload(source, data_bucket)
    clean(data_bucket, data_bucket, columns)
    # The summary reads one copy of the table; reading all of cleaned/ would count every record twice.
    table_files = Tree(FolderBucket(spark, data_bucket.location), TABLE)
    run = train_on_images(
        Tree(data_bucket, SORTED_IMAGES_PREFIX),
        table_files,
        extractor,
        store,
        **train_kwargs,
    )
    if run is None:
        return empty_dataframe(spark, DIAGNOSIS_STATS_SCHEMA)
    store.point_to(run.run_id)

    stats_df = (
        ServedRun.from_store(store)
        .statistics()
        .selectExpr("*", "try_cast(class_label AS BIGINT) AS dx_label")
    )
    mapping_df = read_label_mapping(data_bucket)
    file_counts_df = (
        count_sorted_files(data_bucket)
        .groupBy("dx_label")
        .agg(*named_columns(n_files="sum(n_files)"))
    )
    return (
        mapping_df.join(stats_df, "dx_label")
        .join(file_counts_df, "dx_label", "left")
        .selectExpr(
            "dx_name AS dx",
            "dx_label",
            "class_index",
            "coalesce(n_files, 0) AS n_files",
            "support",
            "class_precision AS precision",
            "class_recall AS recall",
            "accuracy",
        )
    )
