"""Frequencies, medians and other statistics of metadata columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import is_finite, literal, named_columns, quoted
from lesionlake.plans.ordering import with_row_number, with_running_aggregate

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY. HyperLogLog distinct counts
# use 2**SKETCH_BITS registers, which gives a standard error of 0.6%.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 15


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null ``value`` in a single scan."""
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*named_columns(n_rows="count(*)"))
    )


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's values by descending frequency as ``place``, breaking ties in code point order."""
    return with_row_number(
        count_column_values(df, columns), ["-n_rows", "value"], ["column_name"]
    ).drop("group_size")


def _nan_to_null(column: str) -> str:
    return f"IF(isnan({quoted(column)}), NULL, {quoted(column)})"


def lower_median(df: DataFrame, column: str) -> float | None:
    """Return the exact lower median (the ceil(n/2)-th smallest value), ignoring nulls and NaNs."""
    values = df.selectExpr(f"{_nan_to_null(column)} AS value").filter(
        "value IS NOT NULL"
    )
    histogram = values.groupBy("value").agg(*named_columns(n_rows="count(*)"))
    cumulative = with_running_aggregate(
        histogram, "n_up_to", "sum", "n_rows", ["value"]
    )
    query = "SELECT min(value) FROM {counts} WHERE 2 * n_up_to >= (SELECT sum(n_rows) FROM {counts})"
    return df.sparkSession.sql(query, counts=cumulative).first()[0]


def approximate_median(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the approximate ``median`` (an observed value) and exact ``n_values`` and ``n_null``."""
    return df.select(
        *named_columns(
            n_values=f"count({_nan_to_null(column)})",
            n_null=f"count_if({quoted(column)} IS NULL)",
            median=f"percentile_approx({_nan_to_null(column)}, 0.5, {QUANTILE_ACCURACY})",
        )
    )


def describe_numbers(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min and max of the finite values."""
    finite_values = df.selectExpr(
        f"IF({is_finite(quoted(column))}, {quoted(column)}, NULL) AS value"
    )
    return finite_values.select(
        *named_columns(
            n_values="count(value)",
            n_skipped="count_if(value IS NULL)",
            mean="avg(value)",
            std="stddev_samp(value)",
            min="min(value)",
            max="max(value)",
        )
    )


def profile_diagnoses(df: DataFrame) -> DataFrame:
    """Profile each diagnosis with exact counts and estimates of distinct images, distinct lesions and age quartiles."""

    def approx_distinct_expr(column: str) -> str:
        # Hash the values first because the HLL sketch ignores empty strings.
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS}))"

    profile = (
        df.filter("dx IS NOT NULL")
        .groupBy("dx")
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_ages=f"count({_nan_to_null('age')})",
                approx_images=approx_distinct_expr("image_id"),
                approx_lesions=approx_distinct_expr("lesion_id"),
                quartiles=f"percentile_approx({_nan_to_null('age')}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})",
            )
        )
    )
    quartiles = (
        f"quartiles[{index}] AS age_p{percentile}"
        for index, percentile in enumerate((25, 50, 75))
    )
    return profile.selectExpr("* EXCEPT (quartiles)", *quartiles)
