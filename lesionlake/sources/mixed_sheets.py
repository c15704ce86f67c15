"""Read CSV sheets with varying schemas: the required columns in any order, plus any extra columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lesionlake.functions import csv_text
from lesionlake.functions.expressions import (
    array,
    literal,
    named_columns,
    optimizer_barrier,
)
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.csv_exports import Exports

REQUIRED_COLUMNS = ("image_id", "dx", "dx_type", "age", "sex", "localization")
MAX_COLUMNS = 2_000

_HEADER_NAMES_EXPR = csv_text.fields("header")
_MISSING_COLUMNS_EXPR = (
    f"array_except({array(map(literal, REQUIRED_COLUMNS))}, {_HEADER_NAMES_EXPR})"
)


@dataclass(frozen=True)
class UnionedSheets:
    """Typed ``records`` with an ``origin`` column that sorts by file and line.

    Header names may differ only in case, but Spark resolves columns case-insensitively. Extra columns therefore
    get numbered aliases, which ``headings`` maps to the original names.
    """

    records: DataFrame
    headings: dict[str, str]


def find_invalid_sheets(exports: Exports) -> DataFrame:
    """Return the files that ``union_sheets`` skips, each with a ``reason`` and its ``missing`` columns."""
    invalid_df = exports.files.filter(
        f"problem IS NOT NULL OR size({_MISSING_COLUMNS_EXPR}) > 0"
    )
    return invalid_df.select(
        "object_key",
        *named_columns(
            reason="coalesce(problem, 'missing_columns')", missing=_MISSING_COLUMNS_EXPR
        ),
    )


def union_sheets(exports: Exports, max_columns: int = MAX_COLUMNS) -> UnionedSheets:
    """Union sheets by exact column name, inferring the narrowest type that fits each extra column's values.

    Duplicate column names resolve to the first occurrence, unnamed columns are ignored and missing ones are null.
    Raises ``ValueError`` if there are more than ``max_columns`` distinct columns.
    """
    valid_df = exports.files.filter(
        f"problem IS NULL AND size({_MISSING_COLUMNS_EXPR}) = 0"
    )
    extra_names_df = valid_df.selectExpr(
        f"explode({_HEADER_NAMES_EXPR}) AS name"
    ).filter(f"name != '' AND name NOT IN {REQUIRED_COLUMNS}")
    extra_columns = sorted(
        row.name for row in extra_names_df.distinct().take(max_columns)
    )
    if len(REQUIRED_COLUMNS) + len(extra_columns) > max_columns:
        raise ValueError(f"The sheets have more than {max_columns} different columns")
    names_by_alias = {
        f"further_{index}": name for index, name in enumerate(extra_columns)
    }

    column_names_expr = array(map(literal, [*REQUIRED_COLUMNS, *extra_columns]))
    positions_df = valid_df.selectExpr(
        "*", f"{_HEADER_NAMES_EXPR} AS names"
    ).selectExpr(
        "* EXCEPT (names)",
        f"transform({column_names_expr}, name -> int(array_position(names, name)) - 1) AS positions",
    )
    fields_df = exports.lines(positions_df, "positions", "block", "line_no").select(
        "positions",
        *named_columns(
            origin="struct(object_key, block, line_no)",
            fields=optimizer_barrier(csv_text.fields("line")),
        ),
    )
    field_exprs = {
        name: csv_text.field("fields", f"positions[{index}]")
        for index, name in enumerate([*REQUIRED_COLUMNS, *names_by_alias])
    }
    kind_exprs = map(csv_text.value_kind, names_by_alias)
    unioned_df, metrics = checkpoint_with_metrics(
        fields_df.select("origin", *named_columns(**field_exprs)),
        n_records="count(*)",
        **{
            name: csv_text.infer_type_name(f"min({expr})", f"max({expr})")
            for name, expr in zip(names_by_alias, kind_exprs)
        },
    )
    cast_exprs = {
        name: f"CAST({name} AS {metrics.get(name, 'string')})" for name in field_exprs
    }
    cast_exprs["age"] = csv_text.number("age", keep_nan=True)
    return UnionedSheets(
        unioned_df.select(*named_columns(**cast_exprs), "origin"), names_by_alias
    )
