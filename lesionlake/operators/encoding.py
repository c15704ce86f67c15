"""Impute missing metadata values and label-encode the categorical columns."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from lesionlake.functions.expressions import double, named_columns
from lesionlake.operators.cleaning import HAS_ID, fill_missing_values, fill_unknown
from lesionlake.operators.profiling import lower_median, rank_values
from lesionlake.plans.concurrency import run_concurrently
from lesionlake.plans.joins import broadcast_if_small, lookup_join
from lesionlake.plans.ordering import with_row_number
from lesionlake.plans.scratch import checkpoint

# Maps each categorical column to its encoded output column.
CODE_COLUMNS = {
    "dx": "dx_label",
    "sex": "sex_encoded",
    "localization": "localization_encoded",
    "dx_type": "dx_type_encoded",
}
IS_FULLY_ENCODED = " AND ".join(f"{name} IS NOT NULL" for name in CODE_COLUMNS.values())

_CODES_SCHEMA = "column_name string, value string, code bigint, n_rows bigint"


def fit_codes(
    records: DataFrame, columns: tuple[str, ...] = tuple(CODE_COLUMNS)
) -> DataFrame:
    """Assign zero-based codes to each column's values by descending frequency, breaking ties in code point order."""
    return rank_values(records, columns).selectExpr(
        "column_name", "value", "place - 1 AS code", "n_rows"
    )


def label_mapping(codes: DataFrame) -> DataFrame:
    """Return the mapping from ``dx_name`` to integer ``dx_label``."""
    return codes.filter("column_name = 'dx'").selectExpr(
        "value AS dx_name", "code AS dx_label"
    )


def with_labels(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit labels on valid records. Return the records with an integer ``dx_label``, and the ``label_mapping``."""
    records = checkpoint(records)
    mapping = broadcast_if_small(label_mapping(fit_codes(records, ("dx",))))
    return (
        lookup_join(records, mapping.withColumnRenamed("dx_name", "dx"), "dx"),
        mapping,
    )


def encoded_schema(input_schema: StructType) -> StructType:
    """Return the output schema of ``MetadataEncoder.transform``."""
    return StructType(
        input_schema.fields
        + [StructField(name, DoubleType()) for name in CODE_COLUMNS.values()]
    )


@dataclass(frozen=True)
class MetadataEncoder:
    """Median age imputer and category encoder, fitted once so that later records get consistent labels.

    The codes are kept in a DataFrame because free-text categories have unbounded cardinality.
    """

    median_age: float | None
    codes: DataFrame

    @classmethod
    def fit(cls, records: DataFrame) -> "MetadataEncoder":
        """Fit on one record per image. Null categories are filled first, so ``unknown`` also gets a code."""
        return cls(
            *run_concurrently(
                records.sparkSession,
                lambda: lower_median(records, "age"),
                lambda: broadcast_if_small(fit_codes(fill_unknown(records))),
            )
        )

    def keeping_labels(self, previous_mapping: DataFrame) -> "MetadataEncoder":
        """Return a copy that preserves the labels of a previous ``label_mapping`` and appends new diagnoses."""
        previous_labels = previous_mapping.selectExpr("dx_name AS value", "dx_label")
        diagnoses = self.codes.filter("column_name = 'dx'").join(
            previous_labels, "value", "full"
        )
        labels = with_row_number(
            diagnoses, ["dx_label IS NULL", "dx_label", "code"]
        ).selectExpr(
            "'dx' AS column_name",
            "value",
            "place - 1 AS code",
            "coalesce(n_rows, 0) AS n_rows",
        )
        return replace(
            self,
            codes=broadcast_if_small(
                labels.union(self.codes.filter("column_name != 'dx'"))
            ),
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Impute null ages and categories and add the codes. NaN ages are unchanged; unseen values encode to null."""
        encoded = fill_missing_values(
            records.drop(*CODE_COLUMNS.values()), self.median_age
        )
        for input_col, output_col in CODE_COLUMNS.items():
            codes = self.codes.filter(f"column_name = '{input_col}'")
            encoded = lookup_join(
                encoded,
                codes.selectExpr(
                    f"value AS {input_col}", f"double(code) AS {output_col}"
                ),
                input_col,
            )
        return encoded

    def save(self, folder: str) -> None:
        """Write the encoder to a new folder. The median is written last, so a partial save cannot be loaded."""
        self.codes.write.parquet(f"{folder}/codes")
        self.codes.sparkSession.sql(
            f"SELECT {double(self.median_age)} AS age"
        ).write.parquet(f"{folder}/median")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MetadataEncoder":
        median = spark.read.schema("age double").parquet(f"{folder}/median").first().age
        return cls(
            median,
            broadcast_if_small(
                spark.read.schema(_CODES_SCHEMA).parquet(f"{folder}/codes")
            ),
        )


def fill_and_encode(records: DataFrame) -> DataFrame:
    """Fit an encoder on valid records and transform them. This operation is idempotent."""
    records = checkpoint(records)
    return MetadataEncoder.fit(records).transform(records)


def detect_label_changes(feed: DataFrame, baseline_filter: str) -> DataFrame:
    """Compare labels fitted on the records matching ``baseline_filter`` with labels fitted on the whole feed."""
    diagnoses = (
        feed.filter(HAS_ID)
        .groupBy("image_id")
        .agg(
            *named_columns(
                old=f"min_by(dx, row_id) FILTER (WHERE {baseline_filter})",
                new="min_by(dx, row_id)",
            )
        )
    )
    versions = ("old", "new")
    labels = {
        f"{version}_label": f"max(code) FILTER (WHERE column_name = '{version}')"
        for version in versions
    }
    image_counts = {
        f"{version}_images": f"sum(IF(column_name = '{version}', n_rows, 0))"
        for version in versions
    }
    change = """CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed'
                     WHEN old_label = new_label THEN 'same' ELSE 'renumbered' END"""
    comparison = (
        fit_codes(diagnoses, versions)
        .groupBy("value")
        .agg(*named_columns(**labels, **image_counts))
    )
    return comparison.selectExpr(
        "value AS dx", *labels, *image_counts, f"{change} AS change"
    )
