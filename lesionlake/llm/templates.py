"""Hash sliding windows of words, both verbatim and as templates with typed slots masked."""

from collections.abc import Iterator, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lesionlake.llm.words import hash_strings, split_words, window_hashes

# English number words, units (recognised only after a number), and capitalised words that are not names.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion""".split()
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet
    yard yards mile miles mph mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons second seconds min minute minutes h hour hours day days
    week weeks month months year years cent cents dollar dollars euro euros yen percent degree degrees""".split()
SENTENCE_OPENERS = """a after an and at but each find for he how i if in it on she the then there they this we
    what when where which who why you""".split()


class SlotType(IntEnum):
    FIXED = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


_PLACEHOLDER_HASHES = hash_strings(pa.array([f"<{slot.name}>" for slot in SlotType]))


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class Templates:
    """Lowercased word hashes (``values``) and slot types (``slots``) for every word in a block of texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        lower = pc.utf8_lower(words.distinct)
        is_number, is_unit, is_opener = (
            _to_numpy_mask(pc.is_in(lower, pa.array(x)))
            for x in (NUMBER_WORDS, UNITS, SENTENCE_OPENERS)
        )
        is_number = is_number | _to_numpy_mask(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(lower, 0, 1))
        )
        is_name = _to_numpy_mask(pc.utf8_is_title(words.distinct)) & ~is_opener
        self.slots = np.select(
            [is_number, is_name], [SlotType.NUMBER, SlotType.NAME]
        ).astype(np.int8)[words.codes]
        self.values = hash_strings(lower)[words.codes]
        self.offsets = words.offsets
        after_number = np.setdiff1d(
            np.flatnonzero(self.slots == SlotType.NUMBER) + 1, self.offsets
        )
        self.slots[after_number[is_unit[words.codes[after_number]]]] = SlotType.UNIT

    def windows(self, widths: Sequence[int]) -> Iterator[tuple[int, bool, np.ndarray]]:
        """Yield ``(width, masked, hashes)`` without and with slot masking, hashing the window at every word."""
        masked_values = np.where(
            self.slots, _PLACEHOLDER_HASHES[self.slots], self.values
        )
        for width in widths:
            yield width, False, window_hashes(self.values, width)
            yield width, True, window_hashes(masked_values, width)

    def describe(
        self,
        keys: pa.Array,
        starts: np.ndarray,
        hashes: np.ndarray,
        width: int,
        masked: bool,
    ) -> dict:
        """Return columns describing the windows at ``starts`` that lie within a single text.

        A masked window needs at least one slot, or it would duplicate the verbatim window. At least half of its
        words must be fixed, or any list of names or numbers would match it.
        """
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        positions = starts[:, None] + np.arange(width)
        is_valid = starts + width <= self.offsets[text_indices + 1]
        if masked:
            n_slots = np.count_nonzero(self.slots[positions], axis=1)
            is_valid &= (n_slots > 0) & (2 * n_slots <= width)
        starts = starts[is_valid]
        text_indices = text_indices[is_valid]
        positions = positions[is_valid].ravel()
        list_offsets = np.arange(len(starts) + 1) * width
        return {
            "key": keys.take(text_indices),
            "n_words": np.diff(self.offsets)[text_indices],
            "start": starts - self.offsets[text_indices],
            "hash": hashes[starts].view(np.int64),
            "slots": pa.ListArray.from_arrays(list_offsets, self.slots[positions]),
            "fillers": pa.ListArray.from_arrays(
                list_offsets, self.values[positions].view(np.int64)
            ),
        }
