"""Synthetic prose and edge-case texts for the corpus operator tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.samples import make_dataframe

COMMON_WORDS = "the of and to in is that it for on".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\0",
    "É\u00a0é\u2003\U0001f600 İ ß",
    "x" * 70_000,
    "\n" * 5_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        return "".join(
            rng.choices(
                ["ba", "ko", "ri", "mu", "sel", "tan", "vi", "lo", "né", "da"], k=3
            )
        )

    return [
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else generate_word()
        for _ in range(count)
    ]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate a single line of ten-word sentences."""
    tokens = words(random.Random(seed), n_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return make_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
