"""Vectorised word tokenisation for batches of texts, so Python code handles each distinct word only once."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lesionlake.llm.blocks import lengths_to_offsets, pack, unpack

_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 ranges for Latin-1 symbols, general punctuation and CJK punctuation:
# (lead byte, min second byte, max second byte, length in bytes).
_WIDE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return np.frombuffer(data.tobytes().translate(_NOT_SPACE), bool)


def not_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating whitespace and punctuation as delimiters. ``1,250.75`` is one word."""
    word_mask = np.frombuffer(bytearray(data).translate(_LETTER_OR_DIGIT), bool)
    for lead_byte, min_second, max_second, length in _WIDE_PUNCTUATION:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[
            (data[starts + 1] >= min_second) & (data[starts + 1] <= max_second)
        ]
        word_mask[starts[:, None] + np.arange(length)] = False
    digit_indices = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    between_digits = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
    word_mask[between_digits[np.isin(data[between_digits], list(b".,"))]] = True
    return word_mask


@dataclass(frozen=True)
class Words:
    """The concatenated, dictionary-encoded words of several texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _scan(
    texts: pa.Array, mask_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, ...]:
    data, text_offsets = unpack(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " "), np.uint8
    )
    word_mask = mask_fn(data)
    return (
        data,
        text_offsets,
        word_mask,
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2),
    )


def split_words(
    texts: pa.Array, mask_fn: Callable[[np.ndarray], np.ndarray] = not_punctuation
) -> Words:
    data, text_offsets, word_mask, spans = _scan(texts, mask_fn)
    encoded = pack(
        data[word_mask], lengths_to_offsets(spans[:, 1] - spans[:, 0])
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return Words(
        distinct, encoded.indices.to_numpy(), np.searchsorted(spans[:, 0], text_offsets)
    )


def lower_case_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    return Words(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.codes], words.offsets
    )


def word_spans(texts: pa.Array) -> np.ndarray:
    """Return the start and end of each word from ``split_words``, as code point offsets within its text."""
    data, text_offsets, _, spans = _scan(texts, not_punctuation)
    text_starts = text_offsets[np.searchsorted(text_offsets, spans[:, :1], "right") - 1]
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return (
        spans
        - text_starts
        - (
            np.searchsorted(continuations, spans)
            - np.searchsorted(continuations, text_starts)
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + n_windows]
        combined *= _HASH_MULTIPLIER
    return combined ^ (combined >> 32)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
