"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import literal, named_columns
from lesionlake.plans.joins import broadcast_if_small, lookup_join

WORD = literal(r"[^\x20\x09-\x0D]+")

# Non-null key that distinguishes different texts with the same id. Rows with the same id and text are one document.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in ordered let bindings, each evaluated once per row and shadowing any column of the same name.

    The optimizer may inline a regular column into a lambda, which recomputes it for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def long_array(values: Iterable[int]) -> str:
    """Return SQL for a constant BIGINT array that stays a single plan node regardless of its length."""
    return f"CAST(regexp_extract_all('{' '.join(map(str, values))}', '[^ ]+', 0) AS ARRAY<BIGINT>)"


def unused_name(input_df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in input_df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_sql_columns(input_df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace one column per keyword argument, each given as a SQL expression."""
    return input_df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def lookup_by_hash(input_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join like ``lookup_join`` on a non-null integer ``hash``, using a single sort key so Spark can radix sort.

    Joining on the bitwise complement gives the join its own shuffles, so a skewed hash can still be split.
    """
    renamed_lookup = lookup_df.withColumnRenamed("hash", "_lookup_hash")
    return input_df.join(renamed_lookup, F.expr("~hash = ~_lookup_hash"), how).drop(
        "_lookup_hash"
    )


def join_results(
    input_df: DataFrame,
    key_expr: str,
    results: DataFrame,
    columns: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Join ``results`` to the input and add ``columns`` derived from each row's result struct (null if unmatched).

    ``results`` must have one row per ``key`` and is evaluated eagerly. If it is small enough to broadcast, the
    input rows and their texts are not shuffled.
    """
    key_col = unused_name(input_df, "_key")
    result_col = unused_name(input_df, "_found")
    lookup_df = broadcast_if_small(
        results.select(
            *named_columns(**{key_col: "key", result_col: "struct(* EXCEPT (key))"})
        )
    )
    joined = lookup_join(
        with_sql_columns(input_df, **{key_col: key_expr}), lookup_df, key_col
    )
    return with_sql_columns(joined, **columns(result_col)).drop(key_col, result_col)
