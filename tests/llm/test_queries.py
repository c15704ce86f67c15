"""Check the predefined corpus queries on full tables against reference SQL, the tokenizer and the labels."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lesionlake.llm import queries
from lesionlake.llm.bpe import default_tokenizer_path
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.test_pii import plain_spans
from tests.llm.texts import split
from tests.samples import read_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["near_duplicate_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, tiny, query, sql):
    assert_matches_sql(query(spark, tiny), tiny, sql)


def find_documents_with_duplicate_spans(
    texts: dict[int, str], n_words: int, min_distinct: int = 1
) -> set[int]:
    """Return IDs of documents sharing a word n-gram with an earlier one, given ``min_distinct`` or more unique words."""
    first_seen, duplicate_ids = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = split(text)
        ngrams = (
            tuple(words[start : start + n_words])
            for start in range(len(words) - n_words + 1)
        )
        hashes = [hash(ngram) for ngram in ngrams if len(set(ngram)) >= min_distinct]
        if (
            min(
                [first_seen.setdefault(ngram_hash, doc_id) for ngram_hash in hashes],
                default=doc_id,
            )
            < doc_id
        ):
            duplicate_ids.add(doc_id)
    return duplicate_ids


def test_line_dedup_removes_all_long_duplicate_passages_and_preserves_vocabulary(
    spark, small
):
    before = {row["doc_id"]: row["text"] for row in read_rows(small, "documents")}
    result = queries.deduplicated_lines(spark, small).collect()
    after = {row.doc_id: row.text for row in result}
    assert find_documents_with_duplicate_spans(
        before, 51
    ) and not find_documents_with_duplicate_spans(after, 51)
    # A removed passage may combine overlapping spans from two earlier documents.
    assert {
        row.doc_id for row in result if row.n_removed_passages
    } <= find_documents_with_duplicate_spans(before, 26)
    assert set(split(" ".join(after.values()))) == set(split(" ".join(before.values())))
    assert all(
        row.text == before[row.doc_id]
        for row in result
        if not row.n_removed_lines + row.n_removed_passages
    )


def test_token_digests(spark, tiny):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for row in read_rows(tiny, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(row["text"]),
            )
        )
    assert_same_rows(queries.token_digests(spark, tiny), expected)


def test_personal_data(spark, tiny):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, tiny).collect()
    }
    for row in read_rows(tiny, "documents"):
        expected, actual = [
            f"{kind}:{start}:{end}" for start, end, kind in plain_spans(row["text"])
        ], rows_by_id[row["doc_id"]]
        assert (sum(actual[1:5]), actual.base_sha256) == (
            len(expected),
            sha256(",".join(expected)),
        )
        assert [
            span
            for span in actual.spans.split(",")
            if span and not span.startswith("term:")
        ] == expected


def test_quality_verdicts_match_labels(spark, small):
    kept_by_id = {
        row.doc_id: row.kept for row in queries.quality_verdicts(spark, small).collect()
    }
    labels = read_rows(small, "labels")
    fpr, tpr = (
        np.mean(
            [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert fpr <= 0.05 and tpr >= 0.97
