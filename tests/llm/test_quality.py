"""Quality counts match a reference implementation, and the distances separate synthetic junk from prose."""

import random
from collections import Counter

import numpy as np
import pytest

from lesionlake.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from lesionlake.plans.scratch import checkpoint
from tests.compare import assert_same_rows
from tests.llm.texts import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    split,
)


def counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    freqs = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if freqs[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def distance(first: list, second: list) -> float:
    probs = np.array([first, second]) / np.sum([first, second], axis=1, keepdims=True)
    return np.sqrt(
        sum(p[p > 0] @ np.log2(p[p > 0] / probs.mean(axis=0)[p > 0]) for p in probs) / 2
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(6)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A ",
        "\n",
        " \r\n",
        "#é\U0001f600\t",
        "<|\u00a0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "ab " * 50_000,
        generate_prose(1, 50_000) + generate_prose(1, 20),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    quality_df = evaluate_quality(
        documents(spark, texts).selectExpr("*", "string(doc_id) AS lang")
    ).drop("text", "lang")
    expected = [
        (doc_id, *counts(text), not counts(text)[-1], None, None)
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(quality_df, expected)


def test_distance_filter_rejects_junk_unless_text_is_too_short(spark):
    clean = [generate_prose(seed, 10 + 5 * seed) for seed in range(100)]
    rare_words = [
        word
        for word in split(generate_prose(3, 400))
        if word.lower().strip(".") not in COMMON_WORDS
    ]
    numbers = " ".join(map(str, range(99)))
    junk = [
        generate_prose(1, 200).upper(),
        generate_prose(2, 200).replace(" ", "$$$ "),
        " ".join(rare_words),
        numbers,
    ]
    docs = documents(spark, [*clean, *junk, "A B C D E F G H I J K"]).selectExpr(
        "*", "'xx' AS lang"
    )
    references = checkpoint(fit_references(docs))
    results = collect_sorted(evaluate_quality(docs, references))
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(
        junk
    ) + [True]

    reference = references.first()
    word_counts = Counter(split(clean[50]))
    assert set(reference.common_words[:10]) == set(COMMON_WORDS)
    common_counts = [word_counts[word] for word in reference.common_words]
    histogram = [word_counts.total() - sum(common_counts), *common_counts]
    assert results[50].word_distance == pytest.approx(
        distance(histogram, reference.word_counts)
    )


def test_unknown_language_uses_character_distance_only(spark):
    texts = [
        *(generate_prose(seed, 200) for seed in range(12)),
        generate_prose(1, 200)[::-1],
        generate_prose(2, 200).upper(),
    ]
    results = collect_sorted(
        evaluate_quality(
            documents(spark, texts).selectExpr("*", "string(NULL) AS lang")
        )
    )
    assert [(row.kept, row.word_distance) for row in results] == [(True, None)] * 13 + [
        (False, None)
    ]


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ("array(1, 3)", "array(2, 6)"),
        ("array(0, 3)", "array(2, 0)"),
        ("array(0, 0)", "array(1, 1)"),
    ]
    assert spark.range(1).selectExpr(
        *(jensen_shannon_distance(*pair) for pair in pairs)
    ).first() == (0, 1, None)
