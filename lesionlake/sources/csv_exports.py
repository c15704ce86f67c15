"""Read metadata exports from a bucket's landing zone: CSV files with a header and one record per line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lesionlake.functions import csv_text
from lesionlake.functions.expressions import (
    literal,
    named_columns,
    optimizer_barrier,
    quoted,
)
from lesionlake.functions.paths import RAW_PREFIX
from lesionlake.plans.joins import broadcast_if_small, lookup_join
from lesionlake.plans.scratch import checkpoint_with_metrics
from lesionlake.sources.buckets import Bucket

# Expected export header. Only age is numeric.
EXPORT_COLUMNS = (
    "lesion_id",
    "image_id",
    "dx",
    "dx_type",
    "age",
    "sex",
    "localization",
    "notes",
)

TEXT_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class Exports:
    """The ``raw/NAME.csv`` exports. ``files`` has one row per file, with its ``header`` or its ``problem``."""

    files: DataFrame
    blocks: DataFrame
    n_tasks: int

    def lines(self, files: DataFrame, *columns: str) -> DataFrame:
        """Return the lines after the header, repartitioned to avoid skew from uneven file sizes.

        ``columns`` may include columns of ``files``, the line's ``block`` and its ``line_no`` within that block.
        """
        blocks = lookup_join(
            self.blocks, files.filter("problem IS NULL"), "object_key", "inner"
        )
        lines = blocks.selectExpr(
            "* EXCEPT (text)",
            f"posexplode({csv_text.lines('text')}) AS (line_no, line)",
        )
        data_lines = lines.filter("block > header_block OR line_no > 0")
        return data_lines.select("object_key", "line", *columns).repartition(
            self.n_tasks
        )

    def records(self, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
        """Parse typed records, with their ``object_key``, from files whose header exactly matches ``columns``.

        Empty and missing fields become null, extra fields are ignored and whitespace is preserved.
        """
        lines = self.lines(self.files.filter(f"header = {literal(','.join(columns))}"))
        field_exprs = {
            name: csv_text.field("fields", index) for index, name in enumerate(columns)
        }
        if "age" in field_exprs:
            field_exprs["age"] = csv_text.number(field_exprs["age"], keep_nan=True)
        parsed_df = lines.selectExpr(
            "object_key", f"{optimizer_barrier(csv_text.fields('line'))} AS fields"
        )
        return parsed_df.selectExpr(
            "object_key",
            *(f"{expr} AS {quoted(name)}" for name, expr in field_exprs.items()),
        )

    def rejected(self, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
        """Return the files excluded from ``records``, each with its rejection ``reason``."""
        rejected_df = self.files.filter(
            f"problem IS NOT NULL OR header != {literal(','.join(columns))}"
        )
        return rejected_df.selectExpr(
            "object_key", "coalesce(problem, 'unexpected_header') AS reason", "header"
        )

    def inferred_schemas(self) -> DataFrame:
        """Infer the narrowest type that fits all values in each column of each distinct header."""
        header_columns = (
            self.files.filter("problem IS NULL")
            .groupBy("header")
            .agg(*named_columns(n_files="count(*)"))
            .selectExpr(
                "*",
                f"posexplode({csv_text.fields('header')}) AS (column_index, column_name)",
            )
        )
        column_stats = (
            self.lines(self.files, "header")
            .selectExpr(
                "header",
                f"posexplode({csv_text.fields('line')}) AS (column_index, value)",
            )
            .selectExpr(
                "header", "column_index", f"{csv_text.value_kind('value')} AS kind"
            )
            .groupBy("header", "column_index")
            .agg(
                *named_columns(
                    n_fields="count(*)",
                    n_values="count(kind)",
                    narrowest="min(kind)",
                    widest="max(kind)",
                )
            )
        )
        # Every line has at least one field, so the maximum n_fields for a header equals its record count.
        n_records = "coalesce(max(n_fields) OVER (PARTITION BY header), 0)"
        return header_columns.join(
            column_stats, ["header", "column_index"], "left"
        ).selectExpr(
            "header",
            "column_index",
            "column_name",
            "n_files",
            f"{n_records} AS n_records",
            f"{n_records} - coalesce(n_values, 0) AS n_null",
            f"{csv_text.infer_type_name('narrowest', 'widest')} AS inferred_type",
        )


def read_exports(bucket: Bucket) -> Exports:
    """Read the CSV files directly under ``raw/`` and validate that each is readable UTF-8 with a header."""
    # Both passes read the checkpointed text, so a bucket that is mostly images is scanned only once.
    blocks, metrics = checkpoint_with_metrics(
        bucket.csv_blocks(RAW_PREFIX, recursive=False), size="sum(octet_length(text))"
    )
    files = (
        blocks.selectExpr("*", f"{csv_text.first_line('text')} AS first_line")
        .selectExpr(
            "object_key",
            "block",
            "unreadable",
            "text IS NULL AS not_text",
            "first_line",
        )
        .groupBy("object_key")
        .agg(
            *named_columns(
                header="min_by(first_line, block) FILTER (WHERE first_line IS NOT NULL)",
                header_block="min(block) FILTER (WHERE first_line IS NOT NULL)",
                problem="""CASE WHEN bool_or(unreadable) THEN 'unreadable' WHEN bool_or(not_text) THEN 'not_utf8'
                                WHEN count(first_line) = 0 THEN 'empty' END""",
            )
        )
    )
    n_tasks = max(
        bucket.spark.sparkContext.defaultParallelism,
        (metrics["size"] or 0) // TEXT_BYTES_PER_TASK,
    )
    return Exports(broadcast_if_small(files), blocks.drop("unreadable"), n_tasks)
