"""Queries on the raw metadata: cleaning, encoding, validation and profiling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lesionlake.jobs.cleaning import export_label_mapping, export_table
from lesionlake.operators import cleaning, encoding, profiling
from lesionlake.operators.summary import DISTRIBUTIONS
from lesionlake.plans.scratch import checkpoint, scratch_folder
from lesionlake.queries.inputs import feed
from lesionlake.sources.csv_exports import EXPORT_COLUMNS
from lesionlake.sources.csv_folder import read_csv
from lesionlake.sources.tables import write_table

log = logging.getLogger(__name__)

RECORD_COLUMNS = (
    "image_id",
    "lesion_id",
    "dx",
    "dx_type",
    "age",
    "sex",
    "localization",
    "notes",
)
IS_OLD = "recorded_at < TIMESTAMP '2025-10-01 00:00:00Z'"
PREVIEW_ROWS = 5

FIRST_RECORDS_SQL = "SELECT * FROM raw_metadata QUALIFY row_id = min(row_id) OVER (PARTITION BY image_id)"
KEPT_SQL = (
    f"SELECT * FROM ({FIRST_RECORDS_SQL}) WHERE image_id <> '' AND dx IS NOT NULL"
)
_FILLED_SQL = """
SELECT * REPLACE (coalesce(sex, 'unknown') AS sex, coalesce(localization, 'unknown') AS localization,
                  coalesce(dx_type, 'unknown') AS dx_type)
FROM ({kept})"""
_CODES_SQL = """
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS code,
       count(*) AS n_rows
FROM (UNPIVOT (SELECT dx, sex, localization, dx_type FROM fitted) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value"""
_ENCODED_SQL = """
SELECT * REPLACE (coalesce(age, (SELECT quantile_disc(age, 0.5) FROM fitted WHERE NOT isnan(age))) AS age),
       (SELECT code::DOUBLE FROM codes WHERE column_name = 'dx' AND value = dx) AS dx_label,
       (SELECT code::DOUBLE FROM codes WHERE column_name = 'sex' AND value = sex) AS sex_encoded,
       (SELECT code::DOUBLE FROM codes WHERE column_name = 'localization' AND value = localization)
           AS localization_encoded,
       (SELECT code::DOUBLE FROM codes WHERE column_name = 'dx_type' AND value = dx_type) AS dx_type_encoded
FROM filled"""
_IS_OLD_SQL = "epoch_us(recorded_at) < epoch_us(TIMESTAMP '2025-10-01')"


def clean_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per image, with missing values imputed and categories indexed by frequency."""
    return encoding.fill_and_encode(
        cleaning.get_valid_records(feed(spark, folder), RECORD_COLUMNS)
    )


CLEANED_SQL = f"""
WITH filled AS ({_FILLED_SQL}), fitted AS (FROM filled), codes AS ({_CODES_SQL})
SELECT {", ".join(RECORD_COLUMNS)}, dx_label, sex_encoded, localization_encoded, dx_type_encoded FROM ({_ENCODED_SQL})"""
CLEAN_METADATA_SQL = CLEANED_SQL.format(kept=KEPT_SQL)


def export_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned table as multi-file and single-file CSV, then read both back and return their union."""
    cleaned = checkpoint(clean_metadata(spark, folder))
    export_root = scratch_folder(spark, "export")
    export_table(cleaned, f"{export_root}/multi", f"{export_root}/single")
    multi_file, single_file = (
        read_csv(spark, f"{export_root}/{layout}", cleaned.schema).selectExpr(
            f"'{layout}' AS layout", "*"
        )
        for layout in ("multi", "single")
    )
    return multi_file.union(single_file)


EXPORT_CLEANED_CSV_SQL = f"""
SELECT unnest(['multi', 'single']) AS layout,
       * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in RECORD_COLUMNS if name != "age")})
FROM ({CLEAN_METADATA_SQL})"""


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per image ID, with that ID's row count and distinct diagnosis count."""
    records = feed(spark, folder).drop("recorded_at")
    deduplicated = cleaning.deduplicate_by_order(
        records, n_rows="count(*)", n_diagnoses="count(DISTINCT dx)"
    )
    return deduplicated.selectExpr("row_id", *RECORD_COLUMNS, "n_rows", "n_diagnoses")


DEDUP_BY_KEY_SQL = f"""
SELECT row_id, {", ".join(RECORD_COLUMNS)}, count(*) OVER copies AS n_rows, count(DISTINCT dx) OVER copies AS n_diagnoses
FROM raw_metadata WINDOW copies AS (PARTITION BY image_id) QUALIFY row_id = min(row_id) OVER copies"""


def rejected_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the records dropped by cleaning and return them with their rejection reasons."""
    quarantined = write_table(
        cleaning.get_rejected_records(feed(spark, folder)),
        scratch_folder(spark, "quarantine"),
    )
    return quarantined.selectExpr(
        "row_id", "image_id", "dx", "reason", "first_row_id", "image_lost"
    )


REJECTED_METADATA_SQL = f"""
SELECT r.row_id, r.image_id, r.dx,
       CASE WHEN f.row_id IS NULL THEN 'missing_id' WHEN r.row_id > f.row_id THEN 'duplicate' ELSE 'missing_dx' END
           AS reason,
       f.row_id AS first_row_id, CASE WHEN f.row_id IS NOT NULL THEN f.dx IS NULL END AS image_lost
FROM raw_metadata r LEFT JOIN ({FIRST_RECORDS_SQL}) f ON nullif(r.image_id, '') = f.image_id
WHERE r.row_id NOT IN (SELECT row_id FROM ({KEPT_SQL}))"""


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, distinct image IDs and nulls at each cleaning stage, and log the input and output schemas."""
    records = feed(spark, folder)
    log.info("Schema before cleaning: %s", records.schema.simpleString())
    log.info(
        "Schema after cleaning: %s",
        encoding.encoded_schema(
            records.selectExpr(*RECORD_COLUMNS).schema
        ).simpleString(),
    )
    return cleaning.audit_stages(records)


STAGE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT image_id) AS n_image_ids,
               count(*) - count(dx) AS null_dx, count(*) - count(age) AS null_age, count(*) - count(sex) AS null_sex,
               count(*) - count(localization) AS null_localization, count(*) - count(dx_type) AS null_dx_type
        FROM ({stage_sql})"""
    for stage, stage_sql in [
        ("raw", "FROM raw_metadata"),
        ("deduplicated", FIRST_RECORDS_SQL),
        ("filtered", KEPT_SQL),
        ("cleaned", CLEAN_METADATA_SQL),
    ]
)


def label_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Return category codes for diagnosis, sex, body site and confirmation type; export the label mapping as CSV."""
    records = cleaning.get_valid_records(
        feed(spark, folder), tuple(encoding.CODE_COLUMNS)
    )
    codes = encoding.fit_codes(cleaning.fill_unknown(records))
    export_label_mapping(
        encoding.label_mapping(codes), scratch_folder(spark, "label-mapping")
    )
    return codes


LABEL_VOCABULARIES_SQL = (
    f"WITH fitted AS ({_FILLED_SQL.format(kept=KEPT_SQL)}) {_CODES_SQL}"
)


def encode_with_saved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Encode records from October 2025 onward using the saved median and vocabulary fitted on earlier records.

    Rows with an unseen category are quarantined and returned with ``accepted`` set to false.
    """
    root = scratch_folder(spark, "encoder")
    records = checkpoint(
        cleaning.get_valid_records(
            feed(spark, folder), [*RECORD_COLUMNS, "recorded_at"]
        )
    )
    encoding.MetadataEncoder.fit(records.filter(IS_OLD)).save(f"{root}/saved")
    encoded = encoding.MetadataEncoder.load(spark, f"{root}/saved").transform(
        records.filter(f"NOT {IS_OLD}")
    )
    encoded = checkpoint(
        encoded.selectExpr("*", f"{encoding.IS_FULLY_ENCODED} AS accepted")
    )
    encoded.filter("NOT accepted").write.parquet(f"{root}/quarantine")
    return encoded.selectExpr(
        "image_id", "dx", "age", *encoding.CODE_COLUMNS.values(), "accepted"
    )


ENCODE_WITH_SAVED_VOCABULARY_SQL = f"""
WITH filled AS ({_FILLED_SQL.format(kept=KEPT_SQL)}), fitted AS (FROM filled WHERE {_IS_OLD_SQL}),
codes AS ({_CODES_SQL})
SELECT image_id, dx, age, dx_label, sex_encoded, localization_encoded, dx_type_encoded,
       dx_label + sex_encoded + localization_encoded + dx_type_encoded IS NOT NULL AS accepted
FROM ({_ENCODED_SQL}) WHERE NOT {_IS_OLD_SQL}"""


def label_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    """Report how diagnosis labels, and thus class folders, change when records from October 2025 onward are added."""
    return encoding.detect_label_changes(feed(spark, folder), IS_OLD)


_LABELS_SQL = """
SELECT dx, row_number() OVER (ORDER BY count(*) DESC, dx) - 1 AS label, count(*) AS n
FROM (FROM raw_metadata WHERE {} QUALIFY row_id = min(row_id) OVER (PARTITION BY image_id))
WHERE image_id <> '' AND dx IS NOT NULL GROUP BY dx"""
LABEL_RENUMBERING_SQL = f"""
SELECT dx, a.label AS old_label, b.label AS new_label, coalesce(a.n, 0) AS old_images, coalesce(b.n, 0) AS new_images,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
            WHEN a.label = b.label THEN 'same' ELSE 'renumbered' END AS change
FROM ({_LABELS_SQL.format(_IS_OLD_SQL)}) a FULL JOIN ({_LABELS_SQL.format("true")}) b USING (dx)"""


def approx_median_age(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median age in a single pass, and count known and missing ages."""
    estimate = profiling.approximate_median(
        cleaning.get_valid_records(feed(spark, folder), ["age"]), "age"
    )
    return estimate.toDF("n_ages", "n_to_fill", "median_age")


def approx_diagnosis_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw metadata by diagnosis: row count, approximate distinct images and lesions, and age quartiles."""
    return profiling.profile_diagnoses(feed(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each diagnosis, sex and body site in the raw metadata."""
    return profiling.rank_values(feed(spark, folder), list(DISTRIBUTIONS))


VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS place
FROM (UNPIVOT (SELECT dx, sex, localization FROM raw_metadata) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value"""


def age_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of the finite ages in the raw metadata."""
    statistics = profiling.describe_numbers(feed(spark, folder), "age")
    return statistics.toDF(
        "n_ages", "n_skipped", "mean_age", "std_age", "min_age", "max_age"
    )


AGE_STATISTICS_SQL = """
SELECT count(a) AS n_ages, count(*) - count(a) AS n_skipped,
       avg(a) AS mean_age, stddev_samp(a) AS std_age, min(a) AS min_age, max(a) AS max_age
FROM (SELECT CASE WHEN isfinite(age) THEN age END AS a FROM raw_metadata)"""


def preview_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five raw metadata records, ordered by row ID."""
    return (
        feed(spark, folder)
        .selectExpr("row_id", *EXPORT_COLUMNS)
        .orderBy("row_id")
        .limit(PREVIEW_ROWS)
    )


PREVIEW_HEAD_SQL = (
    "SELECT * EXCLUDE (recorded_at) FROM raw_metadata ORDER BY row_id LIMIT 5"
)
