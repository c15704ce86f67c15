"""Tests that duplicate line sequences are removed at any offset, preserving first occurrences and all other text."""

import random

import pytest

from lesionlake.llm import line_dedup
from lesionlake.llm.frames import DOCUMENT_KEY
from lesionlake.llm.line_dedup import SENTENCE_PATTERN, remove_repeated_chunks
from lesionlake.llm.passages import (
    _select_anchors,
    _hashed_windows,
    find_repeated_spans,
)
from tests.compare import assert_same_rows
from tests.llm.texts import documents, collect_sorted, generate_prose, split, words


def lines(first_seed: int, count: int) -> list[str]:
    return [generate_prose(seed, 8) for seed in range(first_seed, first_seed + count)]


def test_removes_duplicates_at_any_offset_and_preserves_surrounding_lines(spark):
    rng = random.Random(1)
    passages = [lines(0, 2), lines(10, 3), lines(20, 40), [generate_prose(99, 51)]]
    texts, expected, seen = [], [], []
    for doc_id in range(40):
        prefix = lines(1000 + 20 * doc_id, rng.randint(0, 5))
        suffix = lines(1010 + 20 * doc_id, rng.randint(0, 5))
        passage = rng.choice(passages)
        texts.append("\n".join(prefix + passage + suffix))
        expected.append(
            (doc_id, "\n".join(prefix + suffix), len(passage))
            if passage in seen
            else (doc_id, texts[-1], 0)
        )
        seen.append(passage)

    repeated = lines(200, 3)
    short_line = generate_prose(300, 9)
    fifty_words = generate_prose(301, 50)
    unchanged = [
        f"{generate_prose(400 + n, 5)}\n{short_line}\n\n\n{n}\n{fifty_words}\n{n}\na\nb"
        for n in range(3)
    ]
    texts += ["\n".join([*repeated, "between", *repeated, ""]), *unchanged]
    expected += [
        (40, "\n".join([*repeated, "between", ""]), 3),
        *((41 + n, text, 0) for n, text in enumerate(unchanged)),
    ]
    result = remove_repeated_chunks(documents(spark, texts))
    assert_same_rows(result, [(*row, 0) for row in expected])
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_preserves_original_and_keeps_only_lines_near_edits_in_copies(
    spark, without_broadcasts
):
    original = lines(0, 200)
    texts = [
        "\n".join([*original[:pos], f"edit {pos}", *original[pos + 1 :]])
        for pos in (200, 50, 120)
    ]
    remaining = [
        row.text.split("\n")
        for row in collect_sorted(remove_repeated_chunks(documents(spark, texts)))
    ]
    assert remaining[0] == [*original, "edit 200"]
    assert (
        "edit 50" in remaining[1]
        and "edit 120" in remaining[2]
        and len(remaining[1] + remaining[2]) < 20
    )


def test_line_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_fn = line_dedup._hashed_windows
    collision_exprs = ("* EXCEPT (hash)", "0 AS hash")
    monkeypatch.setattr(
        line_dedup,
        "_hashed_windows",
        lambda *args: original_fn(*args).selectExpr(*collision_exprs),
    )
    texts = ["\n".join(lines(seed, 3)) for seed in (0, 10, 0)]
    assert [
        row.text
        for row in collect_sorted(remove_repeated_chunks(documents(spark, texts)))
    ] == [*texts[:2], ""]


def test_sentence_pattern_removes_mid_line_duplicates(spark):
    texts = [
        f"{generate_prose(n, 10)} {generate_prose(7, 60)} {generate_prose(10 + n, 10)}"
        for n in range(2)
    ]
    result = collect_sorted(
        remove_repeated_chunks(documents(spark, texts), line_pattern=SENTENCE_PATTERN)
    )
    assert [row.text for row in result] == [
        texts[0],
        f"{generate_prose(1, 10)} {generate_prose(11, 10)}",
    ]


def test_removes_exact_span_of_mid_line_duplicates_over_fifty_words(
    spark, without_broadcasts
):
    rng = random.Random(2)
    texts = []
    expected = []
    seen = set()
    multiline_passage = f"{generate_prose(4, 30)}\n{generate_prose(5, 30)}"
    passages = [
        generate_prose(1, 50),
        generate_prose(2, 51).rstrip("."),
        generate_prose(3, 3000),
        multiline_passage,
    ]
    for doc_id in range(60):
        prefix = (
            f"{generate_prose(100 + doc_id, rng.randint(1, 40))} \U0001f600{doc_id}"
        )
        suffix = f"é{doc_id} {generate_prose(200 + doc_id, 7)}"
        passage = rng.choice(passages)
        text, deduplicated = rng.choice(
            [
                (f"{prefix} {passage} {suffix}", f"{prefix} {suffix}"),
                (f"{prefix} {passage}\n{suffix}", f"{prefix}\n{suffix}"),
                (f"{prefix}\n{passage} {suffix}", f"{prefix}\n{suffix}"),
                (f"{passage} {suffix}", suffix),
                (f"{prefix} {passage}", prefix),
                (
                    f"{prefix} {passage} {doc_id} {passage} {suffix}",
                    f"{prefix} {doc_id} {suffix}",
                ),
            ]
        )
        should_remove = passage in seen and len(passage.split()) > 50
        texts.append(text)
        expected.append(
            (doc_id, deduplicated, 0, text.count(passage))
            if should_remove
            else (doc_id, text, 0, 0)
        )
        seen.add(passage)
    assert_same_rows(remove_repeated_chunks(documents(spark, texts)), expected)


def make_texts_with_passages(
    passages: list[str], first_doc_id: int
) -> tuple[list[str], list[tuple]]:
    """Return texts that each embed one passage mid-line, and the expected rows after keep-first deduplication."""
    texts, expected = [], []
    for doc_id, passage in enumerate(passages, first_doc_id):
        prefix = f"{generate_prose(1000 + doc_id, 1 + doc_id % 40)} <{doc_id}"
        suffix = f"{doc_id}> {generate_prose(2000 + doc_id, 5)}"
        texts.append(f"{prefix} {passage} {suffix}")
        is_duplicate = passage in passages[: doc_id - first_doc_id]
        expected.append(
            (doc_id, f"{prefix} {suffix}", 0, 1)
            if is_duplicate
            else (doc_id, texts[-1], 0, 0)
        )
    return texts, expected


def test_removes_duplicates_despite_earlier_partial_matches(spark):
    tokens = generate_prose(1, 90).split()
    sentences = [generate_prose(seed, 10) for seed in range(10, 40)]
    partial_matches = [" ".join([*tokens[:48], "changed", *tokens[49:]]), *sentences]
    texts, expected = make_texts_with_passages(
        [" ".join(tokens), " ".join(sentences)] * 20, len(partial_matches)
    )
    unchanged = [(doc_id, text, 0, 0) for doc_id, text in enumerate(partial_matches)]
    assert_same_rows(
        remove_repeated_chunks(documents(spark, partial_matches + texts)),
        unchanged + expected,
    )


def test_removes_duplicates_regardless_of_punctuation(spark):
    rng = random.Random(3)
    passages = [
        sep.join(words(rng, n))
        for sep in (" ", ", ", "? ", "! ", "; ", ": ", "\t")
        for n in (51, 300)
    ]
    texts, expected = make_texts_with_passages(
        [*passages, " ".join(["la"] * 51)] * 4, 0
    )
    assert_same_rows(remove_repeated_chunks(documents(spark, texts)), expected)


def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark):
    rng = random.Random(4)
    texts = []
    expected = []
    seen = set()
    sources = [words(rng, 400), rng.choices("ab", k=400), ["x", "y", "z"] * 130]
    for doc_id in range(150):
        tokens = [f"<{doc_id}>"]
        for start in rng.choices(range(300), k=3):
            tokens += rng.choice(sources)[start : start + rng.randint(20, 90)]
        ngrams = [
            tuple(tokens[start : start + 51]) for start in range(len(tokens) - 50)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(51)
        }
        texts.append(" ".join(tokens))
        expected.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
        seen.update(ngrams)
    assert [
        split(row.text)
        for row in collect_sorted(remove_repeated_chunks(documents(spark, texts)))
    ] == expected


def test_window_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    collision_exprs = ("* EXCEPT (hash)", "0 AS hash")
    target = "lesionlake.llm.passages._hashed_windows"
    monkeypatch.setattr(
        target, lambda *args: _hashed_windows(*args).selectExpr(*collision_exprs)
    )
    texts = [f"<{doc_id} {generate_prose(1, 50)} {doc_id}>" for doc_id in range(3)]
    assert [
        row.text
        for row in collect_sorted(remove_repeated_chunks(documents(spark, texts)))
    ] == texts


def test_materializes_windows_once_with_only_bigint_columns(spark):
    separators, checkpoints = " \t\n\v\f\r", []
    texts = [
        f"{sep}<{doc_id}{sep * 2}{sep.join(generate_prose(1, 500).split())} {doc_id}>"
        for doc_id, sep in enumerate(separators)
    ]

    def materialize(df):
        checkpoints.append(df.localCheckpoint())
        return checkpoints[-1]

    spans_df = find_repeated_spans(
        documents(spark, texts).selectExpr(f"{DOCUMENT_KEY} AS key", "text"),
        50,
        materialize,
    )
    assert_same_rows(
        spans_df.selectExpr("key.doc_id", "inline(spans)"),
        [(doc_id, 1, 501) for doc_id in range(1, 6)],
    )
    window_dfs = [df for df in checkpoints if df.count() >= len(texts) * 450]
    assert [{dtype for _, dtype in df.dtypes} for df in window_dfs] == [{"bigint"}]


def find_spans_with_stats(spark, texts: list[str]) -> tuple[list, dict[str, int]]:
    """Return the repeated spans, along with counts of the windows hashed and excerpts compared."""
    row_counts = {}

    def materialize(df):
        checkpointed_df = df.localCheckpoint()
        row_counts.update(
            dict.fromkeys(checkpointed_df.columns, checkpointed_df.count())
        )
        return checkpointed_df

    spans_df = find_repeated_spans(
        documents(spark, texts).selectExpr(f"{DOCUMENT_KEY} AS key", "text"),
        50,
        materialize,
    )
    spans = spans_df.selectExpr("key.doc_id", "inline(spans)").collect()
    return spans, {"hashed": row_counts["position"], "compared": row_counts["content"]}


def test_skips_window_hashing_for_repeats_within_single_document(spark):
    texts = [" ".join([generate_prose(1, 20)] * 50), " ".join(["la"] * 1000)]
    assert find_spans_with_stats(spark, texts) == ([], {"hashed": 0, "compared": 0})


def test_avoids_per_window_comparison_for_shared_repetitive_text(spark):
    spans, stats = find_spans_with_stats(
        spark, [f"<{doc_id} {'la ' * 1020}{doc_id}>" for doc_id in range(3)]
    )
    assert_same_rows(spans, [(1, 1, 1021), (2, 1, 1021)])
    assert stats["compared"] < 100


@pytest.mark.parametrize("width", [1, 2, 3, 7, 12, 51])
def test_starts_new_anchor_when_window_minimizer_changes(spark, width):
    rng = random.Random(5)
    n_candidates = width - max(width // 3, 1) + 1
    texts = [
        " ".join(tokens)
        for n in (*range(49, 62), 400)
        for tokens in (words(rng, n), rng.choices("abc", k=n))
    ]
    docs = documents(spark, texts).selectExpr("doc_id AS key", "text")
    expected = []
    for doc_id, hashes in docs.selectExpr(
        "key", "transform(split(text, ' '), word -> hash(word))"
    ).collect():
        anchor_starts = {}
        for start in range(len(hashes) - width + 1):
            anchor_starts.setdefault(
                min(range(start, start + n_candidates), key=hashes.__getitem__), start
            )
        expected += [
            (doc_id, start, min(pos + width, len(hashes)))
            for pos, start in anchor_starts.items()
        ]
    assert_same_rows(_select_anchors(docs, width).drop("hash"), expected)
