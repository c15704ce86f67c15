"""Queries on the training job's inputs: the class folders and the metadata CSV directory tree."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.scores import one_hot
from lesionlake.jobs.training import Tree, load_csv_tree, build_summary_report
from lesionlake.operators import class_labels, splits
from lesionlake.operators.encoding import CODE_COLUMNS
from lesionlake.operators.summary import compute_summary_entries
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import scratch_folder
from lesionlake.queries.exports import DECIMAL_SQL, FIELDS_SQL, TEXT_SQL
from lesionlake.queries.inputs import (
    CLASS_FOLDERS,
    CSV_TREE,
    empty_store,
    training_bucket,
)
from lesionlake.sources.class_folders import filter_class_images, index_classes
from lesionlake.sources.csv_exports import EXPORT_COLUMNS
from lesionlake.sources.csv_tree import CsvTree, read_csv_tree

TREE_COLUMNS = (*EXPORT_COLUMNS, *CODE_COLUMNS.values(), "dx_name")
TREE_NUMERIC_COLUMNS = ("age", *CODE_COLUMNS.values())

_CLASS_FILES_SQL = """
SELECT *, split_part(path, '/', 2) AS class_name, string_split(path, '/')[-1] AS file_name,
       (dense_rank() OVER (ORDER BY split_part(path, '/', 2)) - 1)::INT AS class_index
FROM training_files WHERE regexp_matches(path, '^train/[^/]+/')"""
_CLASSES_SQL = f"SELECT DISTINCT class_name, class_index FROM ({_CLASS_FILES_SQL})"
_IMAGES_SQL = rf"FROM ({_CLASS_FILES_SQL}) WHERE regexp_matches(path, '(?i)\.(jpg|jpeg|png|bmp)$')"

_FIELD_SQL = r'(?:"(?:[^"]|"")*"|(?:[^",\n][^,\n]*?)??)'
_ROWS_SQL = rf"""
SELECT path, line_no, {FIELDS_SQL} AS fields
FROM (SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT path, [l FOR l IN regexp_extract_all(text, '({_FIELD_SQL}(?:,{_FIELD_SQL})*)(?:\r?\n|$)', 1)
                          IF l <> ''] AS lines
            FROM (SELECT path, {TEXT_SQL} AS text FROM training_files
                  WHERE starts_with(path, 'csv/') AND ends_with(path, '.csv'))
            WHERE regexp_full_match(text, '{_FIELD_SQL}(?:(?:,|\r?\n){_FIELD_SQL})*')))"""
_VALID_ROWS_SQL = f"""
SELECT *, arg_min(fields, line_no) OVER file AS names FROM ({_ROWS_SQL})
WINDOW file AS (PARTITION BY path) QUALIFY max(len(fields)) OVER file = len(names)"""


def _list_class_files(spark: SparkSession, folder: str) -> DataFrame:
    return training_bucket(spark, folder).listing(CLASS_FOLDERS)


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return filter_class_images(_list_class_files(spark, folder), CLASS_FOLDERS)


def _read_classes(spark: SparkSession, folder: str) -> DataFrame:
    return index_classes(_list_class_files(spark, folder), CLASS_FOLDERS)


def _read_csv_tree(spark: SparkSession, folder: str) -> CsvTree:
    return load_csv_tree(
        Tree(training_bucket(spark, folder), CSV_TREE),
        scratch_folder(spark, "skipped-csv"),
    )


def scan_class_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List each image in the class folders with its class name and index."""
    images = lookup_join(
        _images(spark, folder), _read_classes(spark, folder), "class_name"
    )
    return images.selectExpr(
        "path", "class_name", "class_index", "file_name", "size_bytes"
    )


CLASS_FOLDERS_SQL = f"""
SELECT path, class_name, class_index, file_name, octet_length(content) AS size_bytes FROM ({_IMAGES_SQL})"""


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out the first 20% of each class, ordered by file name, for validation."""
    return splits.split_images(_images(spark, folder)).drop("file_name")


STRATIFIED_SPLIT_SQL = f"""
SELECT path, class_name, row_number() OVER (PARTITION BY class_name ORDER BY file_name, path) AS place,
       if(place <= count(*) OVER (PARTITION BY class_name) // 5, 'validation', 'training') AS split
FROM ({_IMAGES_SQL})"""


def epoch_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign images to batches of 32 for 15 epochs, reshuffling the training images each epoch."""
    return splits.assign_batches(splits.split_images(_images(spark, folder)))


def one_hot_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-hot training targets in long format, with one row per image and class."""
    images = lookup_join(
        _images(spark, folder), _read_classes(spark, folder), "class_name"
    )
    targets = images.selectExpr(
        "path", f"{one_hot('class_index', 'n_classes')} AS targets"
    )
    return targets.selectExpr(
        "path", "posexplode_outer(targets) AS (class_index, target)"
    )


ONE_HOT_TARGETS_SQL = f"""
SELECT path, other::INT AS class_index, (other = own)::DOUBLE AS target
FROM (SELECT path, class_index AS own, unnest(range((SELECT count(*) FROM ({_CLASSES_SQL})))) AS other
      FROM ({_IMAGES_SQL}))"""


def scan_csv_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Union all CSV files in the tree by column name. Malformed files are skipped and reported."""
    return _read_csv_tree(spark, folder).records(TREE_COLUMNS, TREE_NUMERIC_COLUMNS)


_TEXTS_SQL = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in TREE_COLUMNS
)
_NUMBERS_SQL = ", ".join(
    f"if(regexp_full_match({name}, {DECIMAL_SQL}), {name}, NULL)::DOUBLE AS {name}"
    for name in TREE_NUMERIC_COLUMNS
)
CSV_TREE_SQL = f"""
SELECT * REPLACE ({_NUMBERS_SQL}) FROM (SELECT path, {_TEXTS_SQL} FROM ({_VALID_ROWS_SQL}) WHERE line_no > 1)"""


def metadata_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary report for the CSV tree and return its entries."""
    summary_entries = compute_summary_entries(_read_csv_tree(spark, folder))
    empty_store(spark).write_documents(build_summary_report(summary_entries, "summary"))
    return summary_entries.drop("order")


METADATA_SUMMARY_SQL = f"""
WITH records AS ({CSV_TREE_SQL}),
names AS (SELECT DISTINCT unnest(names) AS name FROM ({_VALID_ROWS_SQL}) WHERE line_no = 1)
SELECT 'total_samples' AS section, 'all' AS name, count(*)::DOUBLE AS value FROM records HAVING EXISTS (FROM names)
UNION ALL SELECT 'columns', name, NULL FROM names
UNION ALL SELECT 'class_distribution', dx, count(*) FROM records WHERE dx IS NOT NULL GROUP BY dx
UNION ALL SELECT 'sex_distribution', sex, count(*) FROM records WHERE sex IS NOT NULL GROUP BY sex
UNION ALL SELECT 'localization_distribution', localization, count(*) FROM records
          WHERE localization IS NOT NULL GROUP BY localization
UNION ALL SELECT 'age_statistics', unnest(['mean', 'std', 'min', 'max']),
                 unnest([avg(age), stddev_samp(age), min(age), max(age)])
          FROM records HAVING 'age' IN (FROM names)"""


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and validation image counts per class folder, with the class index and diagnosis name."""
    classes, csv_tree = run_concurrently(
        spark,
        lambda: _read_classes(spark, folder),
        lambda: read_csv_tree(training_bucket(spark, folder), CSV_TREE),
    )
    diagnosis_names = class_labels.get_diagnosis_names(
        csv_tree.records(["dx_name", "dx_label"], TREE_NUMERIC_COLUMNS)
    )
    counts = splits.count_splits(_images(spark, folder), classes).join(
        diagnosis_names, "class_name", "left"
    )
    per_class_columns = (
        "class_name",
        "class_index",
        "dx_name",
        "n_training",
        "n_validation",
    )
    return counts.selectExpr(
        *per_class_columns, "n_classes", "total_training", "total_validation"
    )


SPLIT_COUNTS_SQL = f"""
WITH records AS ({CSV_TREE_SQL})
SELECT class_name, class_index,
       (SELECT min(dx_name) FROM records
        WHERE dx_label = floor(dx_label) AND try_cast(dx_label AS HUGEINT)::VARCHAR = class_name) AS dx_name,
       n_training, n_validation, (count(*) OVER ())::INT AS n_classes,
       (sum(n_training) OVER ())::BIGINT AS total_training, (sum(n_validation) OVER ())::BIGINT AS total_validation
FROM (SELECT class_name, class_index, count(*) FILTER (split = 'training') AS n_training,
             count(*) FILTER (split = 'validation') AS n_validation
      FROM ({_CLASSES_SQL}) LEFT JOIN ({STRATIFIED_SPLIT_SQL}) USING (class_name) GROUP BY ALL)"""


def audit_class_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Count the images in each class folder with matching, mismatched, conflicting or missing labels in the CSV tree."""
    records = read_csv_tree(training_bucket(spark, folder), CSV_TREE).records(
        ["image_id", "dx_label"], TREE_NUMERIC_COLUMNS
    )
    return class_labels.compare_with_records(_images(spark, folder), records)


CLASS_FOLDER_AUDIT_SQL = f"""
SELECT class_name, count(*) AS n_images, count(*) FILTER (folders = [class_name]) AS n_confirmed,
       count(*) FILTER (len(folders) = 1) - n_confirmed AS n_misfiled,
       count(*) FILTER (len(folders) > 1) AS n_disputed, count(*) - count(folders) AS n_unrecorded
FROM ({_IMAGES_SQL})
LEFT JOIN (SELECT image_id, list(DISTINCT dx_label::HUGEINT::VARCHAR) AS folders FROM ({CSV_TREE_SQL})
           WHERE dx_label = try_cast(dx_label AS HUGEINT) GROUP BY image_id) ON image_id = split_part(file_name, '.', 1)
GROUP BY class_name"""
