"""Tokenize raw documents after toxicity filtering, deduplication and benchmark decontamination.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Null and empty texts pass through
all stages and produce no tokens; see the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.llm import decontamination, jaccard_join, line_dedup, toxicity
from lesionlake.llm.bpe import BytePairCodec
from lesionlake.llm.frames import WORD, unused_name, with_sql_columns
from lesionlake.llm.queries import read_table, toxicity_model
from lesionlake.llm.workspace import run_stages

# A duplicate trimmed to less than one shingle would be missed by near-duplicate detection.
MIN_WORDS_LEFT = 5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, update ``n_chars``, and drop documents that become too short."""
    count_cols = {
        param: unused_name(docs, f"_{param}")
        for param in ("count_column", "passage_column")
    }
    is_unchanged = f"{' + '.join(count_cols.values())} = 0"
    deduped_df = line_dedup.remove_repeated_chunks(docs, **count_cols)
    if "n_chars" in docs.columns:
        deduped_df = with_sql_columns(
            deduped_df, n_chars=f"IF({is_unchanged}, n_chars, length(text))"
        )
    return deduped_df.filter(
        f"{is_unchanged} OR regexp_count(text, {WORD}) >= {MIN_WORDS_LEFT}"
    ).drop(*count_cols.values())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ``ids``, token count and decoded ``text``."""
    encoded_df = BytePairCodec(spark).encode(docs, with_decoded=True)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded AS text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)
