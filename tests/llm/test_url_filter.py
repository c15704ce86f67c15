"""URLs are classified by rule, falling back to two character n-gram models that match a reference implementation."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from lesionlake.llm.queries import URL_RULES
from lesionlake.llm.url_filter import classify_urls, build_rule_table
from tests.compare import assert_same_rows
from tests.samples import make_dataframe


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        (
            "x://É.example.com/de/\n://b/",
            "É.example.com",
            "/de/\n://b/",
            "example.com/de/",
            "block",
        ),
        ("http://a.org/fr/#x", "a.org", "/fr/", "org/fr/", "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("http://internet/", "internet", "/", None, None),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    edge_case_rules = [
        ("allow", "tie.test", "/"),
        ("block", "TIE.test", "/"),
        (None, "internet", "/"),
        ("block", None, ""),
    ]
    pages = make_dataframe(spark, [case[:1] for case in cases], "url string")
    classified_df = classify_urls(
        pages, build_rule_table(spark, [*URL_RULES, *edge_case_rules])
    )
    assert_same_rows(
        classified_df.selectExpr(
            "url", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        ),
        cases,
    )
    assert {row.verdict for row in classified_df.collect()} == {"allow", "block"}


def char_ngrams(url: str) -> list[str]:
    padded = "AAAA" + re.sub("[0-9]", "0", url.lower()) + "Z"
    return [padded[start : start + 5] for start in range(len(padded) - 4)]


def log_likelihood(url: str, train_urls: list[str]) -> float:
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for train_url in train_urls
        if zlib.crc32(train_url.encode()) % 5
        for ngram in char_ngrams(train_url)
    ):
        for length in range(5):
            counts_by_context[ngram[4 - length : 4]][ngram[4]] += 1
    total = 0
    for ngram in char_ngrams(url):
        probability = 1 / 61
        for counts in filter(
            None, (counts_by_context[ngram[4 - length : 4]] for length in range(5))
        ):
            probability = (counts[ngram[4]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / len(char_ngrams(url))


def test_models_generalize_rules_to_unmatched_hosts(spark, without_broadcasts):
    # Made-up sites.
    allowed = [
        f"https://library{n}.good.test/articles/history/{n * 7}" for n in range(60)
    ]
    blocked = [f"http://casino{n}.bad.test/win-bonus?spin={n * 3}" for n in range(60)]
    unmatched = {
        "https://library.else.test/articles/1": "allow",
        "http://casino.else.test/win-bonus?spin=1": "block",
    }
    pages = make_dataframe(
        spark,
        [(url,) for url in [*allowed, *blocked, *blocked[:5], *unmatched]],
        "url string",
    )
    rules = build_rule_table(
        spark, [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    )
    predictions = classify_urls(pages, rules).filter("rule IS NULL").collect()
    assert {row.url: row.verdict for row in predictions} == unmatched
    for row in predictions:
        assert row.score == pytest.approx(
            log_likelihood(row.url, allowed) - log_likelihood(row.url, blocked)
        )
        assert round(row.block_probability) == (row.verdict == "block")
