"""Summarise a training run's metadata: record count, columns, distributions and age statistics."""

from pyspark.sql import DataFrame

from lesionlake.functions import json_text
from lesionlake.functions.expressions import struct
from lesionlake.operators.profiling import count_column_values, describe_numbers
from lesionlake.plans.scratch import checkpoint
from lesionlake.sources.csv_tree import CsvTree

# Summary section name for each categorical column, and the statistics reported for age.
DISTRIBUTIONS = {
    "dx": "class_distribution",
    "sex": "sex_distribution",
    "localization": "localization_distribution",
}
AGE_STATISTICS = ("mean", "std", "min", "max")


def _sort_key_expr(ordinal: str, path: str = "''") -> str:
    return f"{struct(path=path, number=f'bigint({ordinal})')} AS order"


def _count_and_age_stats(tree: CsvTree, records: DataFrame) -> DataFrame:
    """Return the record count if any file has a header, and age statistics if any header includes ``age``."""
    entries = ["'total_samples', 'all', double(n_values + n_skipped), 0"]
    entries += [
        f"'age_statistics', '{name}', `{name}`, {index}"
        for index, name in enumerate(AGE_STATISTICS)
    ]
    has_age = tree.rows.filter("is_header").selectExpr(
        "bool_or(array_contains(names, 'age'))"
    )
    return (
        describe_numbers(records, "age")
        .selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (section, name, value, number)"
        )
        .withColumn("has_age", has_age.scalar())
        .filter("IF(section = 'total_samples', has_age IS NOT NULL, has_age)")
        .selectExpr("section", "name", "value", _sort_key_expr("number"))
    )


def compute_summary_entries(tree: CsvTree) -> DataFrame:
    """Return one row per summary entry: ``section``, ``name``, ``value`` and ``order`` within the section.

    Sections whose column is missing from every file are omitted. The result is empty if no file is readable.
    """
    records = tree.records([*DISTRIBUTIONS, "age"], numbers=["age"]).withColumnsRenamed(
        DISTRIBUTIONS
    )
    first_seen = _sort_key_expr("first_seen.position", "first_seen.path")
    columns = tree.column_names().selectExpr(
        "'columns'", "name", "double(NULL)", first_seen
    )
    counts = count_column_values(records, list(DISTRIBUTIONS.values()))
    distributions = counts.selectExpr(
        "column_name", "value", "double(n_rows)", _sort_key_expr("-n_rows")
    )
    return checkpoint(
        _count_and_age_stats(tree, records).union(columns).union(distributions)
    )


def build_summary_document(entries: DataFrame) -> DataFrame:
    """The text of ``metadata_summary.json`` as ``body``; no row without leaves. A missing column gives ``{}``.

    One task assembles it, from counts only: it receives no more than the document itself holds.
    """

    def entries_expr(section: str) -> str:
        return f"sort_array(collect_list(struct(order, name, value)) FILTER (WHERE section = '{section}'))"

    def map_expr(section: str, value_type: str) -> str:
        return f"map_from_entries(transform({entries_expr(section)}, e -> struct(e.name, {value_type}(e.value)))) AS {section}"

    fields = [
        "bigint(max(value) FILTER (WHERE section = 'total_samples')) AS total_samples",
        f"{entries_expr('columns')}.name AS columns",
        *(map_expr(section, "bigint") for section in DISTRIBUTIONS.values()),
        map_expr("age_statistics", "double"),
    ]
    summary = entries.selectExpr(*fields).filter("total_samples IS NOT NULL")
    return summary.selectExpr(f"{json_text.to_pretty_json('struct(*)')} AS body")
