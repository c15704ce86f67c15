"""Recursively read the CSV files in a folder and union them by column name.

Headers may differ between files, and quoted fields may contain newlines. A file is skipped entirely if it is
unreadable, empty or not UTF-8, or if it has an unclosed quote or a record with more fields than its header.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lesionlake.functions import csv_text
from lesionlake.functions.expressions import literal, named_columns, quoted
from lesionlake.plans.joins import broadcast_if_small, lookup_join
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.sources.buckets import Bucket


@dataclass(frozen=True)
class CsvTree:
    """``rows`` holds the header and data rows of valid files; ``skipped`` lists invalid files with a ``reason``."""

    rows: DataFrame
    skipped: DataFrame

    def column_names(self) -> DataFrame:
        """Return each distinct column ``name`` with ``first_seen``, a sort key of file path and column position."""
        names = self.rows.filter("is_header").selectExpr(
            "path", "posexplode(names) AS (position, name)"
        )
        return names.groupBy("name").agg(
            *named_columns(first_seen="min(struct(path, position))")
        )

    def records(
        self, columns: Sequence[str], numbers: Collection[str] = ()
    ) -> DataFrame:
        """Return all records with their ``path`` and the given columns. Columns missing from a file are null.

        Columns in ``numbers`` are parsed as doubles, or null if not a decimal number. The rest are strings.
        """
        field_exprs = {
            name: csv_text.field(
                "fields", f"int(array_position(names, {literal(name)})) - 1"
            )
            for name in columns
        }
        typed_exprs = {name: quoted(name) for name in columns}
        typed_exprs |= {
            name: csv_text.number(quoted(name), keep_nan=False)
            for name in columns
            if name in numbers
        }
        return (
            self.rows.filter("NOT is_header")
            .select("path", *named_columns(**field_exprs))
            .select("path", *named_columns(**typed_exprs))
        )


def _assign_chunk_ids(blocks: DataFrame) -> DataFrame:
    """Assign the same chunk ID (``piece``) to blocks spanned by a quoted field, and flag ``unclosed`` chunks.

    Each block is evaluated twice, as if starting outside and inside quotes. This shows whether it preserves,
    toggles or sets the quote state, and a window over just these per-block flags then resolves the actual states.
    """
    if_outside, if_inside = (
        csv_text.ends_inside_quotes(expr) for expr in ("text", """concat('"', text)""")
    )
    running_window = "OVER (PARTITION BY object_key ORDER BY block)"
    last_reset_expr = f"coalesce(last(IF(if_outside = if_inside, int(if_outside) - flips, NULL), true) {running_window}, 0)"
    return (
        blocks.selectExpr(
            "object_key",
            "block",
            f"{if_outside} AS if_outside",
            f"{if_inside} AS if_inside",
        )
        .selectExpr(
            "*", f"count_if(if_outside AND NOT if_inside) {running_window} AS flips"
        )
        .selectExpr(
            "object_key", "block", f"pmod({last_reset_expr} + flips, 2) = 0 AS closes"
        )
        .selectExpr("*", f"count_if(closes) {running_window} - int(closes) AS piece")
        .selectExpr(
            "* EXCEPT (closes)",
            "piece = count_if(closes) OVER (PARTITION BY object_key) AS unclosed",
        )
    )


def _build_chunks_with_header(blocks: DataFrame) -> DataFrame:
    """Merge line blocks into standalone CSV chunks, each with the file's header followed by complete records."""
    blocks, metrics = checkpoint_with_metrics(blocks, any_split="max(block) > 0")
    if not metrics["any_split"]:
        return blocks
    blocks_with_chunk_ids = blocks.join(
        _assign_chunk_ids(blocks), ["object_key", "block"]
    )
    # The text after an unclosed quote may be most of the file, so exclude it from collect_list.
    concat_expr = "array_join(sort_array(collect_list(IF(unclosed, NULL, struct(block, text)))).text, '')"
    text_expr = f"""CASE WHEN bool_or(text IS NULL) THEN NULL WHEN bool_or(unclosed) THEN '"' ELSE {concat_expr} END"""
    aggregations = named_columns(unreadable="bool_or(unreadable)", text=text_expr)
    chunks = checkpoint(
        blocks_with_chunk_ids.groupBy("object_key", "piece").agg(*aggregations)
    )

    first_records = chunks.selectExpr(
        "object_key", "piece", f"get({csv_text.records('text')}, 0) AS record"
    )
    headers = first_records.groupBy("object_key").agg(
        *named_columns(header="min(nvl2(record, struct(piece, record), NULL))")
    )
    text_with_header = (
        r"IF(piece > header.piece, concat(header.record, '\r\n', text), text)"
    )
    return lookup_join(chunks, headers, "object_key").selectExpr(
        "object_key", "unreadable", f"{text_with_header} AS text"
    )


def read_csv_tree(bucket: Bucket, prefix: str = "") -> CsvTree:
    """Recursively read all ``.csv`` files under a prefix."""
    files = (
        _build_chunks_with_header(bucket.csv_blocks(prefix, recursive=True))
        .selectExpr(
            "object_key AS path", "unreadable", f"{csv_text.records('text')} AS records"
        )
        .selectExpr(
            "path",
            "records",
            f"{csv_text.fields('get(records, 0)')} AS names",
            """CASE WHEN unreadable THEN 'unreadable' WHEN records IS NULL THEN 'not_utf8'
                    WHEN size(records) = 0 THEN 'empty' END AS file_problem""",
        )
    )
    # One file may hold most of the records, so rebalance before parsing fields to avoid skew.
    rows = checkpoint(
        files.selectExpr(
            "path",
            "names",
            "file_problem",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .hint("rebalance")
        .selectExpr("*", f"{csv_text.fields('record')} AS fields")
        .selectExpr(
            "path",
            "names",
            "fields",
            "record_no = 0 AS is_header",
            f"""CASE WHEN file_problem IS NOT NULL THEN file_problem
                     WHEN {csv_text.has_unclosed_quote("record")} THEN 'open_quote'
                     WHEN size(fields) > size(names) THEN 'surplus_fields' END AS problem""",
        )
    )
    invalid_files = (
        rows.filter("problem IS NOT NULL")
        .groupBy("path")
        .agg(*named_columns(reason="min(problem)"))
    )
    skipped = broadcast_if_small(invalid_files)
    return CsvTree(
        lookup_join(rows.drop("problem"), skipped, "path", "left_anti"), skipped
    )
