"""Deduplicate and filter metadata to one valid record per image.

Deduplication runs before the completeness filter, so an image is dropped if its retained record has no diagnosis.
Strings are compared exactly, without trimming, case folding or normalisation. Deduplication uses aggregation to
handle skew: a placeholder id with millions of records is reduced to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import (
    array,
    double,
    column_list,
    literal,
    named_columns,
    quoted,
    struct,
)
from lesionlake.operators.profiling import lower_median
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint

# Optional categorical columns and the fill value for their nulls.
OPTIONAL_CATEGORIES = ("sex", "localization", "dx_type")
UNKNOWN = "unknown"

# Exports have no arrival order, so ties between duplicates are broken by these columns, in order.
TIE_BREAK_COLUMNS = (
    "dx",
    "dx_type",
    "age",
    "sex",
    "localization",
    "lesion_id",
    "notes",
)

HAS_ID = "(image_id IS NOT NULL AND image_id != '')"
IS_COMPLETE = f"({HAS_ID} AND dx IS NOT NULL)"


def deduplicate_by_order(
    feed: DataFrame, order: str = "row_id", **aggregates: str
) -> DataFrame:
    """Return the full record with the lowest ``order`` for each id, plus any aggregates over that id's records.

    Null ids form one group. Supports streaming DataFrames.
    """
    record = (
        f"struct({column_list(name for name in feed.columns if name != 'image_id')})"
    )
    deduplicated = feed.groupBy("image_id").agg(
        *named_columns(_first=f"min_by({record}, {order})", **aggregates)
    )
    return deduplicated.selectExpr("image_id", "_first.*", *aggregates)


def deduplicate_by_completeness(records: DataFrame, **aggregates: str) -> DataFrame:
    """Return the record with the fewest nulls for each id, breaking ties by lowest ``origin``."""
    null_flags = array(f"{quoted(name)} IS NULL" for name in records.columns)
    return deduplicate_by_order(
        records,
        f"struct(size(array_remove({null_flags}, false)), origin)",
        **aggregates,
    )


def deduplicate_by_values(records: DataFrame, **aggregates: str) -> DataFrame:
    """Return the first record for each id, ordered by ``TIE_BREAK_COLUMNS`` and then the remaining columns, nulls last."""
    value_cols = [name for name in records.columns if name != "image_id"]
    order = [name for name in TIE_BREAK_COLUMNS if name in value_cols] + [
        name for name in value_cols if name not in TIE_BREAK_COLUMNS
    ]
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, order))
    deduplicated = records.groupBy("image_id").agg(
        *named_columns(_least=f"min(struct({nulls_last}))", **aggregates)
    )
    return deduplicated.selectExpr(
        "image_id", *(f"_least.{quoted(name)}" for name in value_cols), *aggregates
    )


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Drop records missing an id or a diagnosis. Whitespace-only ids and empty diagnoses count as present."""
    return records.filter(IS_COMPLETE)


def fill_unknown(records: DataFrame) -> DataFrame:
    """Fill nulls with ``unknown`` in the optional categorical columns that are present."""
    present_cols = [name for name in OPTIONAL_CATEGORIES if name in records.columns]
    return records.withColumns(
        {name: F.expr(f"coalesce({name}, {literal(UNKNOWN)})") for name in present_cols}
    )


def fill_missing_values(records: DataFrame, median_age: float | None) -> DataFrame:
    """Apply ``fill_unknown`` and impute null ages with the median. NaN ages are left unchanged."""
    return fill_unknown(records).withColumn(
        "age", F.expr(f"coalesce(age, {double(median_age)})")
    )


def get_valid_records(
    feed: DataFrame, columns: Sequence[str] = ("image_id", "dx")
) -> DataFrame:
    """Return the given columns of the records that pass cleaning, reading only the required columns."""
    required_cols = dict.fromkeys(["row_id", "image_id", "dx", *columns])
    return drop_incomplete(
        deduplicate_by_order(feed.selectExpr(*map(quoted, required_cols)))
    ).selectExpr(*map(quoted, columns))


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return the full records rejected by cleaning, with diagnostic columns for fixing them upstream.

    ``reason`` is ``missing_id``, ``duplicate`` or ``missing_dx``. ``first_row_id`` identifies the record retained
    by deduplication, and ``image_lost`` indicates whether that record was also rejected.
    """
    ids_with_rejects = (
        feed.filter(HAS_ID)
        .groupBy("image_id")
        .agg(
            *named_columns(
                first_row_id="min(row_id)",
                image_lost="min_by(dx IS NULL, row_id)",
                n_rows="count(*)",
            )
        )
        .filter("image_lost OR n_rows > 1")
        .drop("n_rows")
    )
    reason = "CASE WHEN row_id > first_row_id THEN 'duplicate' WHEN image_lost THEN 'missing_dx' END AS reason"
    with_reason = lookup_join(
        feed.filter(HAS_ID), ids_with_rejects, "image_id", "inner"
    ).selectExpr("*", reason)
    missing_id = feed.filter(f"NOT {HAS_ID}").selectExpr("*", "'missing_id' AS reason")
    return with_reason.filter("reason IS NOT NULL").unionByName(
        missing_id, allowMissingColumns=True
    )


def audit_stages(feed: DataFrame) -> DataFrame:
    """Count the rows, ids and nulls remaining after each cleaning stage, in a single pass over the feed."""
    audit_cols = ("dx", "age", *OPTIONAL_CATEGORIES)
    raw_null_counts = {
        f"null_{name}": f"count_if({name} IS NULL)" for name in audit_cols
    }
    first_records = checkpoint(
        deduplicate_by_order(
            feed.select("row_id", "image_id", *audit_cols),
            n_rows="count(*)",
            **raw_null_counts,
        )
    )
    with_originals = first_records.selectExpr(
        "*", f"struct({column_list(audit_cols)}) AS unfilled"
    )
    per_image = fill_missing_values(
        with_originals, lower_median(drop_incomplete(first_records), "age")
    )

    def build_counts(condition: str, prefix: str = "unfilled.") -> dict[str, str]:
        null_counts = {
            f"null_{name}": f"count_if({condition} AND {prefix}{name} IS NULL)"
            for name in audit_cols
        }
        return {
            "n_rows": f"count_if({condition})",
            "n_image_ids": f"count_if({condition} AND image_id IS NOT NULL)",
            **null_counts,
        }

    deduplicated = build_counts("true")
    filtered = build_counts(IS_COMPLETE)
    cleaned = build_counts(IS_COMPLETE, "")
    raw = deduplicated | {
        name: f"coalesce(sum({name}), 0)"
        for name in deduplicated
        if name != "n_image_ids"
    }
    stages = {
        "raw": raw,
        "deduplicated": deduplicated,
        "filtered": filtered,
        "cleaned": cleaned,
    }
    rows = array(
        struct(stage=literal(stage), **counts) for stage, counts in stages.items()
    )
    return per_image.selectExpr(f"{rows} AS stages").selectExpr("inline(stages)")


def classify_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Tag each incoming record (one per id) with an ``action``: ``inserted``, ``updated`` or ``unchanged``."""
    record = f"struct({column_list(existing.columns)})"
    joined = incoming.join(
        existing.selectExpr("image_id", f"{record} AS _stored"), "image_id", "left"
    )
    action = f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN _stored = {record} THEN 'unchanged' ELSE 'updated' END"
    return joined.selectExpr("* EXCEPT (_stored)", f"{action} AS action")
