"""Regex detectors for direct personal identifiers (PII)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    entity: str


@dataclass(frozen=True)
class Detector:
    """A PII pattern. ``hint`` is a regex prefilter, and ``entity`` normalizes a match or returns None to reject it."""

    kind: str
    hint: str
    pattern: str
    entity: Callable[[str], str | None] = str.lower


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _normalize_ipv4(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(match: str) -> str | None:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return digits if 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0 else None


def _normalize_phone_number(match: str) -> str | None:
    digits = _extract_digits(match)
    return digits if 10 <= len(digits) <= 15 else None


# The lookbehinds and possessive quantifiers do not affect the matches. They keep the search linear on long runs.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _normalize_ipv4,
    ),
    Detector(
        "card",
        r"[0-9]([ -]?[0-9]){13}",
        r"[0-9](?:[ -]?[0-9])++",
        _normalize_card_number,
    ),
    Detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
)


def find_mentions(
    texts: pa.Array, detectors: Sequence[Detector]
) -> dict[int, list[Mention]]:
    """Map each matching row index to its mentions, sorted by start, then detector order. Different kinds may overlap."""
    mentions_by_row: dict[int, list[Mention]] = {}
    for detector in detectors:
        pattern = regex.compile(detector.pattern)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if (entity := detector.entity(match[0])) is not None:
                    mentions_by_row.setdefault(row, []).append(
                        Mention(*match.span(), detector.kind, entity)
                    )
    return {
        row: sorted(mentions_by_row[row], key=lambda mention: mention.start)
        for row in sorted(mentions_by_row)
    }
