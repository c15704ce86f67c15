"""Tests that PII detection matches reference regexes and that quasi-identifiers are redacted. All data is synthetic."""

import random
import re

import pyarrow as pa

from lesionlake.llm.identifiers import DETECTORS, find_mentions
from lesionlake.llm.pii import RedactionPolicy, sanitise
from tests.llm.texts import documents, collect_sorted, generate_prose


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: all(
            int(octet) <= 255 for octet in value.split(".")
        ),
        "card": lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 10 <= len(digits) <= 15,
    }
    matches = [
        (match, kind)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (*match.span(), kind)
        for match, kind in matches
        if validators[kind](match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


def test_linear_time_detectors_match_reference_regexes():
    rng = random.Random(8)
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "é",
        "0",
        "255",
        "256",
        "1.2.3",
        "4111111111111111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(20_000)
    ]
    mentions_by_row = find_mentions(pa.array(texts), DETECTORS)
    assert [
        [mention[:3] for mention in mentions_by_row.get(i, [])]
        for i in range(len(texts))
    ] == list(map(plain_spans, texts))
    assert {
        mention.kind for mentions in mentions_by_row.values() for mention in mentions
    } == {"email", "ip", "card", "phone"}


def test_handles_long_digit_sequences_efficiently():
    text = "7" * 2_000_000 + " a@b.c, " + "0" * 9_000 + "1.2.3.4"
    assert [
        mention.entity for mention in find_mentions(pa.array([text]), DETECTORS)[0]
    ] == ["a@b.c", "1.2.3.4"]


def test_generalises_or_removes_quasi_identifiers(spark, without_broadcasts):
    pii_template = "Café \U0001f600: the Zanzibar oboist of Lothwick, ada@example.org, {} or ask in LOTHWICK"
    background_texts = [
        f"Café \U0001f600: ask the musician of a lot in town, or {generate_prose(seed, 20)}"
        for seed in range(200)
    ]
    texts = [pii_template.format("the " * (11 + n)) for n in range(3)]
    texts += [
        "the Quux of +4111111111111111 and 10.0.0.1",
        "Zanzibar",
        "a flautist",
        "a flautist",
    ] * 2
    texts += ["a flautist"] * 20
    policy = RedactionPolicy(
        max_disclosure=0.8, broader={"oboist": "musician", "flautist": "musician"}
    )
    result = collect_sorted(
        sanitise(documents(spark, texts + background_texts), policy)
    )

    redacted_template = (
        "Café \U0001f600: the [REMOVED] [musician] of lot*, [EMAIL], {} or ask in lot*"
    )
    assert [row.sanitised for row in result[:3]] == [
        redacted_template.format("the " * (11 + n)) for n in range(3)
    ]
    spans = [(span.kind, texts[0][span.start : span.end]) for span in result[0].spans]
    terms = [("term", word) for word in ("Zanzibar", "oboist", "Lothwick")]
    assert spans == [*terms, ("email", "ada@example.org"), ("term", "LOTHWICK")]
    assert result[3].sanitised == "the Quux of +[CARD] and [IP]"
    assert all(row.sanitised == row.text and row.spans == [] for row in result[8:])


def test_redacts_quasi_identifiers_at_any_distance_from_entity(spark):
    body = generate_prose(1, 300)
    correlated = [f"Zanzibar {body} ada@example.org 10.0.0.1"] * 3 + [
        f"bo@example.org {body} Quux"
    ] * 4
    # "Lothwick" is as rare as the email address, but mostly occurs in documents without it.
    uncorrelated = [
        f"Lothwick {body} cy@example.org",
        *[f"{body} cy@example.org", "Lothwick"] * 2,
    ]
    result = collect_sorted(
        sanitise(documents(spark, correlated + uncorrelated + [body] * 100))
    )

    redacted = [f"[REMOVED] {body} [EMAIL] [IP]"] * 3 + [
        f"[EMAIL] {body} [REMOVED]"
    ] * 4
    masked = [text.replace("cy@example.org", "[EMAIL]") for text in uncorrelated]
    assert [row.sanitised for row in result] == redacted + masked + [body] * 100
