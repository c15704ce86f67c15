"""Queries on the CSV exports in the landing bucket: reading, upserting and end-to-end cleaning."""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions import paths
from lesionlake.functions.expressions import array, literal, named_columns, struct
from lesionlake.jobs import cleaning
from lesionlake.jobs.sorting import count_sorted_files
from lesionlake.operators.cleaning import get_valid_records
from lesionlake.operators.encoding import CODE_COLUMNS
from lesionlake.plans.scratch import scratch_folder
from lesionlake.queries.inputs import (
    create_empty_bucket,
    feed,
    raw_bucket,
    create_scratch_copy,
)
from lesionlake.queries.landing import IMAGE_FILES_SQL
from lesionlake.queries.metadata import CLEANED_SQL, IS_OLD, KEPT_SQL, RECORD_COLUMNS
from lesionlake.sources.class_folders import Tree, filter_class_images
from lesionlake.sources.csv_exports import read_exports
from lesionlake.sources.csv_folder import read_csv

IS_OLD_FILE = "modified_at < TIMESTAMP '2025-10-01 00:00:00Z'"

DECIMAL_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
TEXT_SQL = r"regexp_replace(try(decode(content)), '^\x{FEFF}', '')"
FIELDS_SQL = """
[if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
 FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""
_FILES_SQL = rf"""
SELECT object_key, [l FOR l IN regexp_split_to_array({TEXT_SQL}, '\r?\n') IF l <> ''] AS lines
FROM raw_objects WHERE regexp_full_match(object_key, 'raw/[^/]*\.csv')"""
_LINES_SQL = f"""
SELECT *, {FIELDS_SQL} AS fields
FROM (SELECT object_key, lines[1] AS header, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS line_no
      FROM ({_FILES_SQL}))"""
_TYPE_SQL = f"""
CASE WHEN count(v) = 0 THEN 'string'
     WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
     WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
     WHEN bool_and(v = 'NaN' OR regexp_full_match(v, {DECIMAL_SQL})) THEN 'double'
     WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END"""


def scan_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exports as typed records. Files with an unexpected header or invalid text are rejected and reported."""
    return cleaning.load_records(
        raw_bucket(spark, folder), scratch_folder(spark, "rejected-exports")
    )


RAW_CSV_SQL = f"""
SELECT object_key, nullif(fields[1], '') AS lesion_id, nullif(fields[2], '') AS image_id, nullif(fields[3], '') AS dx,
       nullif(fields[4], '') AS dx_type,
       CASE WHEN fields[5] = 'NaN' OR regexp_full_match(fields[5], {DECIMAL_SQL}) THEN fields[5]::DOUBLE END AS age,
       nullif(fields[6], '') AS sex, nullif(fields[7], '') AS localization, nullif(fields[8], '') AS notes
FROM ({_LINES_SQL}) WHERE header = 'lesion_id,image_id,dx,dx_type,age,sex,localization,notes'"""
_INCOMING_SQL = f"""
FROM ({RAW_CSV_SQL}) WHERE image_id IS NOT NULL AND dx IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY dx, dx_type, age, sex, localization, lesion_id, notes) = 1"""


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types for each distinct CSV header to expose schema drift."""
    return read_exports(raw_bucket(spark, folder)).inferred_schemas()


CSV_SCHEMAS_SQL = f"""
WITH headers AS (
    SELECT lines[1] AS line, count(*) AS n_files, sum(len(lines) - 1)::BIGINT AS n_records
    FROM ({_FILES_SQL}) WHERE len(lines) > 0 GROUP BY ALL),
names AS (
    SELECT line AS header, (generate_subscripts(fields, 1) - 1)::INT AS column_index, unnest(fields) AS column_name,
           n_files, n_records
    FROM (SELECT *, {FIELDS_SQL} AS fields FROM headers)),
cells AS (
    SELECT header, generate_subscripts(fields, 1) - 1 AS position, nullif(unnest(fields), '') AS v FROM ({_LINES_SQL}))
SELECT names.*, n_records - count(v) AS n_null, {_TYPE_SQL} AS inferred_type
FROM names LEFT JOIN cells ON names.header = cells.header AND column_index = position
GROUP BY names.header, column_index, column_name, n_files, n_records"""


def upsert_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a table with the feed's valid records, upsert the exports, and return each row with its ``action``."""
    root = scratch_folder(spark, "metadata")
    table = cleaning.metadata_table(spark, f"{root}/table")
    table.upsert(get_valid_records(feed(spark, folder), RECORD_COLUMNS))
    changes = cleaning.upsert_exports(
        raw_bucket(spark, folder), table, f"{root}/rejected_exports"
    )
    merged = table.read().join(changes.select("image_id", "action"), "image_id", "left")
    return merged.selectExpr(*RECORD_COLUMNS, "coalesce(action, 'kept') AS action")


UPSERT_METADATA_SQL = f"""
WITH stored AS (SELECT {", ".join(RECORD_COLUMNS)} FROM ({KEPT_SQL})),
incoming AS (SELECT {", ".join(RECORD_COLUMNS)} FROM ({_INCOMING_SQL}))
SELECT *, 'kept' AS action FROM stored ANTI JOIN incoming USING (image_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (image_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM stored) SEMI JOIN stored USING (image_id)"""


def clean_raw_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and purge a copy of the bucket, and return the written table with the output file count per image."""
    destination = create_empty_bucket(spark)
    result = cleaning.clean(create_scratch_copy(spark, folder), destination, purge=True)
    table = read_csv(
        spark, f"{destination.location}/{cleaning.TABLE}", result.table.rows.schema
    )
    with_file_counts = table.join(
        count_sorted_files(destination).drop("dx_label"), "image_id", "left"
    )
    return with_file_counts.selectExpr(
        *RECORD_COLUMNS, *CODE_COLUMNS.values(), "coalesce(n_files, 0) AS n_files"
    )


CLEAN_RAW_BUCKET_SQL = f"""
SELECT c.*, coalesce(n, 0) AS n_files
FROM ({CLEANED_SQL.format(kept=_INCOMING_SQL)}) c
LEFT JOIN (SELECT image_id, count(DISTINCT file_name) AS n FROM ({IMAGE_FILES_SQL})
           WHERE content IS NOT NULL GROUP BY ALL) USING (image_id)"""


def clean_mixed_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean exports with mixed schemas, write the table, and return it unpivoted with each column's type."""
    destination = create_empty_bucket(spark)
    deduplicated = cleaning.deduplicate_exports(
        raw_bucket(spark, folder), destination.report_folder("rejected_exports"), None
    )
    table = cleaning.build_cleaned_table(deduplicated, destination)
    cleaning.write_cleaned_table(table, destination, single_file=False)
    cells = array(
        struct(
            column_name=literal(header_name),
            column_type=literal(dtype),
            number_value=name if dtype == "double" else "double(NULL)",
            text_value="string(NULL)" if dtype == "double" else f"string({name})",
        )
        for header_name, (name, dtype) in zip(table.header, table.rows.dtypes)
        if name != "image_id"
    )
    return table.rows.selectExpr("image_id", f"inline({cells})")


_OWN_TEXTS = ("dx", "dx_type", "sex", "localization")
_OWN_NUMBERS = ("age", *CODE_COLUMNS.values())
MIXED_SHEETS_SQL = f"""
WITH sheets AS (
    SELECT object_key, {FIELDS_SQL} AS names FROM (SELECT object_key, lines[1] AS line FROM ({_FILES_SQL}))
    WHERE list_has_all(names, ['image_id', 'dx', 'dx_type', 'age', 'sex', 'localization'])),
cells AS (
    SELECT object_key, line_no, name, nullif(fields[list_position(names, name)], '') AS v
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM sheets) JOIN ({_LINES_SQL}) USING (object_key)
    WHERE name <> ''),
further AS (
    SELECT name, {_TYPE_SQL} AS kind
    FROM (SELECT DISTINCT unnest(names) AS name FROM sheets) LEFT JOIN cells USING (name)
    WHERE name NOT IN {("", "image_id", *_OWN_TEXTS, *_OWN_NUMBERS)} GROUP BY name),
fullest AS (
    FROM (SELECT object_key, line_no, map(list(name), list(v)) AS r,
                 count(v) FILTER (name <> 'age' OR v = 'NaN' OR regexp_full_match(v, {DECIMAL_SQL})) AS n
          FROM cells GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY r['image_id'] ORDER BY n DESC, object_key, line_no) = 1),
kept AS (
    SELECT r, {", ".join(f"r['{name}'] AS {name}" for name in RECORD_COLUMNS if name != "age")},
           CASE WHEN r['age'] = 'NaN' OR regexp_full_match(r['age'], {DECIMAL_SQL}) THEN r['age']::DOUBLE END AS age
    FROM fullest WHERE image_id IS NOT NULL AND dx IS NOT NULL),
cleaned AS ({CLEANED_SQL.format(kept="FROM kept")})
SELECT image_id, name AS column_name, kind AS column_type, if(kind = 'double', r[name]::DOUBLE, NULL) AS number_value,
       CASE WHEN kind = 'string' THEN r[name] WHEN kind = 'boolean' THEN lower(r[name])
            WHEN kind <> 'double' THEN r[name]::BIGINT::VARCHAR END AS text_value
FROM kept, further
UNION ALL SELECT image_id, unnest({list(_OWN_TEXTS)}), 'string', NULL, unnest([{", ".join(_OWN_TEXTS)}]) FROM cleaned
UNION ALL SELECT image_id, unnest({list(_OWN_NUMBERS)}), 'double', unnest([{", ".join(_OWN_NUMBERS)}]), NULL
FROM cleaned"""


def reclean_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and purge data from before October 2025, add the rest, clean again, and report each image's outcome."""
    bucket = create_empty_bucket(spark)
    destination = create_empty_bucket(spark)
    records = feed(spark, folder)
    bucket.absorb(raw_bucket(spark, folder, IS_OLD_FILE))
    initial_records = cleaning.deduplicate_feed(records.filter(IS_OLD), latest=False)
    first_run = cleaning.clean(
        bucket, destination, winners=initial_records, single_file=False, purge=True
    )
    bucket.absorb(raw_bucket(spark, folder, f"NOT {IS_OLD_FILE}"))
    second_run = cleaning.clean(
        bucket,
        destination,
        winners=cleaning.deduplicate_feed(records),
        single_file=False,
    )

    def get_copied_files(result: cleaning.Cleaning, **columns: str) -> DataFrame:
        copied = result.sort.files.filter("status = 'copied'").join(
            result.table.mapping, "dx_label"
        )
        return copied.select(
            *named_columns(file_name=paths.file_name("object_key"), **columns)
        )

    training_images = filter_class_images(
        Tree(destination, paths.SORTED_IMAGES_PREFIX).current_keys(),
        paths.SORTED_IMAGES_PREFIX,
    )
    hashed_images = destination.digests(
        training_images,
        "path",
        "content_sha256",
        paths.SORTED_IMAGES_PREFIX,
        reread=True,
    )
    current_images = hashed_images.selectExpr(
        "*", "bigint(class_name) AS dx_label"
    ).join(second_run.table.mapping, "dx_label")
    action_expr = """CASE WHEN old_label IS NULL THEN 'added' WHEN path IS NULL THEN 'withdrawn'
                     WHEN old_dx != dx_name THEN 'corrected' WHEN old_label != dx_label THEN 'renumbered'
                     ELSE 'kept' END AS action"""
    return (
        get_copied_files(
            first_run, old_key="object_key", old_label="dx_label", old_dx="dx_name"
        )
        .join(get_copied_files(second_run, new_key="object_key"), "file_name", "full")
        .join(current_images, "file_name", "left")
        .selectExpr(
            "file_name",
            "coalesce(old_key, new_key) AS object_key",
            "old_label",
            "path AS dest_key",
            "content_sha256",
            action_expr,
        )
    )


_LABELS_SQL = """
WITH kept AS (
    FROM (FROM raw_metadata WHERE {seen} QUALIFY row_id = {winner}(row_id) OVER (PARTITION BY image_id))
    WHERE image_id <> '' AND dx IS NOT NULL)
SELECT image_id, dx, label
FROM kept
JOIN (SELECT dx, row_number() OVER (ORDER BY count(*) DESC, dx) - 1 AS label FROM kept GROUP BY dx) USING (dx)"""
_OCTOBER_SQL = "epoch_us(TIMESTAMP '2025-10-01')"
RECLEANED_BUCKET_SQL = f"""
WITH earlier AS ({_LABELS_SQL.format(seen=f"epoch_us(recorded_at) < {_OCTOBER_SQL}", winner="min")}),
later AS ({_LABELS_SQL.format(seen="true", winner="max")})
SELECT file_name, object_key, if(epoch_us(modified_at) < {_OCTOBER_SQL}, earlier.label, NULL) AS old_label,
       'cleaned/img/' || later.label || '/' || file_name AS dest_key,
       if(dest_key IS NULL, NULL, sha256(content)) AS content_sha256,
       CASE WHEN old_label IS NULL THEN 'added' WHEN dest_key IS NULL THEN 'withdrawn'
            WHEN earlier.dx <> later.dx THEN 'corrected' WHEN old_label <> later.label THEN 'renumbered'
            ELSE 'kept' END AS action
FROM ({IMAGE_FILES_SQL}) LEFT JOIN earlier USING (image_id) LEFT JOIN later USING (image_id)
WHERE content IS NOT NULL AND (old_label IS NOT NULL OR dest_key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY old_label IS NULL, object_key) = 1"""
