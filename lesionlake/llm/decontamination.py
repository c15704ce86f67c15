"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Matching ignores case and punctuation. Word windows (n-grams) are hashed both verbatim and with typed placeholders,
and document windows are joined to benchmark windows on that hash. A fixed-size Bloom filter drops nearly all
non-matching windows before the shuffle. Windows with the same offset between item and document form an alignment,
which counts if its slot substitutions are consistent: each value always has the same replacement, and no two names
share a replacement.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lesionlake.functions.expressions import double, named_columns
from lesionlake.llm.blocks import TEXT, split_into_blocks
from lesionlake.llm.frames import (
    DOCUMENT_KEY,
    join_results,
    unused_name,
    with_sql_columns,
)
from lesionlake.llm.templates import SlotType, Templates
from lesionlake.llm.workspace import storing
from lesionlake.plans.joins import broadcast_if_small
from lesionlake.plans.tasks import Batches, map_batches

_WINDOWS_PER_BATCH = 100_000


@dataclass(frozen=True)
class ContaminationSettings:
    """Detection thresholds. An item has leaked if its matched words reach ``min_coverage`` or ``passage_words``.

    Items shorter than ``window`` must match in full, and those under ``min_item_words`` are skipped as too generic.
    The Bloom filter has ``2 ** bitmap_power`` 64-bit cells; a smaller filter is slower but gives the same results.
    """

    window: int = 8
    min_item_words: int = 4
    min_coverage: float = 0.5
    passage_words: int = 13
    min_consistency: float = 0.75
    bitmap_power: int = 20


def _select_windows(
    df: DataFrame,
    key_expr: str,
    widths: Sequence[int],
    selector: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per selected window. ``selector`` maps window hashes to the start indices to keep."""

    def generate_windows(batches: Batches) -> Batches:
        for block in split_into_blocks(batches):
            templates = Templates(block["text"])
            for width, masked, hashes in templates.windows(widths):
                selected = selector(hashes)
                for offset in range(0, len(selected), _WINDOWS_PER_BATCH):
                    starts = selected[offset : offset + _WINDOWS_PER_BATCH]
                    yield pa.record_batch(
                        templates.describe(block["key"], starts, hashes, width, masked)
                    )

    keyed = df.select(*named_columns(key=key_expr, text=TEXT))
    window_schema = "n_words bigint, start bigint, hash bigint, slots array<tinyint>, fillers array<bigint>"
    return map_batches(
        keyed, generate_windows, f"key {keyed.dtypes[0][1]}, {window_schema}"
    )


def _build_bloom_filter(
    item_windows: DataFrame, bitmap_power: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a blocked Bloom filter: a hash's high bits select a cell, and its low bits select two bits in that cell."""
    cell = named_columns(cell=f"shiftrightunsigned(hash, {64 - bitmap_power})")
    bits = named_columns(
        bits="bit_or(shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)))"
    )
    cells = item_windows.groupBy(*cell).agg(*bits).toArrow()
    bitmap = np.zeros(1 << bitmap_power, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = item_windows.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint64)
    )

    def probe(hashes: np.ndarray) -> np.ndarray:
        cell_bits = broadcast_bitmap.value[
            (hashes >> (64 - bitmap_power)).view(np.int64)
        ]
        return np.flatnonzero(
            cell_bits >> (hashes & 63) & cell_bits >> (hashes >> 6 & 63) & 1
        )

    return probe


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Collect matched item positions, verbatim positions and slot substitutions per document, item and offset."""
    positions = "sequence(item.start, item.start + size(fillers) - 1)"
    substitutions = "transform(item.slots, (slot, i) -> struct(slot AS slot, item.fillers[i] AS was, fillers[i] AS now))"
    array_exprs = {
        "places": positions,
        "verbatim": f"IF(fillers = item.fillers, {positions}, NULL)",
        "fillings": f"filter({substitutions}, each -> each.slot != {SlotType.FIXED})",
    }
    group_keys = named_columns(
        item_key="item.key", item_words="item.n_words", shift="start - item.start"
    )
    aggregations = {
        name: f"array_distinct(flatten(collect_list({sql})))"
        for name, sql in array_exprs.items()
    }
    return matches.groupBy("key", *group_keys).agg(*named_columns(**aggregations))


def _consistency_score() -> str:
    """Return SQL for the fraction of an alignment's distinct substitutions that do not conflict."""
    name_substitutions = f"filter(fillings, each -> each.slot = {SlotType.NAME})"
    n_one_to_many = "size(fillings) - size(array_distinct(fillings.was))"
    n_many_to_one = (
        f"size({name_substitutions}) - size(array_distinct({name_substitutions}.now))"
    )
    return f"1 - coalesce(try_divide({n_one_to_many} + {n_many_to_one}, size(fillings)), 0)"


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    item_key = "named_struct('item_id', item_id, 'text_hash', xxhash64(text))"
    all_widths = range(
        min(settings.min_item_words, settings.window), settings.window + 1
    )
    candidate_windows = _select_windows(
        benchmark, item_key, all_widths, lambda hashes: np.arange(len(hashes))
    )
    item_windows = candidate_windows.filter(
        f"size(slots) = least(n_words, {settings.window})"
    )
    items = broadcast_if_small(
        item_windows.selectExpr(
            "hash", "struct(key, n_words, start, slots, fillers) AS item"
        )
    )
    widths = items.selectExpr("collect_set(size(item.slots))").first()[0]
    matches = _select_windows(
        docs, DOCUMENT_KEY, widths, _build_bloom_filter(items, settings.bitmap_power)
    ).join(items, "hash")

    is_consistent = f"{_consistency_score()} >= {double(settings.min_consistency)}"
    alignments = with_sql_columns(
        _aggregate_alignments(matches), consistent=is_consistent
    )
    matched_positions = alignments.select(
        "key",
        "item_key",
        "item_words",
        *named_columns(changed="consistent AND size(places) > size(verbatim)"),
        *named_columns(place="explode(IF(consistent, places, verbatim))"),
    )
    aggregations = named_columns(
        n_matched="size(collect_set(place))", reparameterised="bool_or(changed)"
    )
    match_stats = matched_positions.groupBy("key", "item_key", "item_words").agg(
        *aggregations
    )
    coverage = "n_matched / item_words AS coverage"
    leaks = match_stats.selectExpr(
        "key", "item_key.item_id", "n_matched", coverage, "reparameterised"
    )
    return leaks.filter(
        f"coverage >= {double(settings.min_coverage)} OR n_matched >= {settings.passage_words}"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return ``n_matched`` words, ``coverage`` and ``reparameterised`` for each ``doc_id`` and leaked ``item_id``."""
    return _compute_leaks(docs, benchmark, settings).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add ``contaminated``, the leaked item count ``n_items``, and ``find_leaks`` details for the highest-coverage item.

    Coverage ties are broken by the smallest item id. Null and empty texts on either side never match. Rows with
    the same id and text are treated as one document or item, and null is treated as a regular id. An empty
    benchmark flags no documents.
    """
    summary = named_columns(
        n_items="count(*)",
        best="min(struct(-coverage, item_id, coverage, reparameterised))",
    )

    def build_flags(result_col: str) -> dict[str, str]:
        best_match = {
            name: f"{result_col}.best.{name}"
            for name in ("item_id", "coverage", "reparameterised")
        }
        return {
            "contaminated": f"{result_col} IS NOT NULL",
            "n_items": f"coalesce({result_col}.n_items, 0)",
            **best_match,
        }

    with storing(docs.sparkSession):
        return join_results(
            docs,
            DOCUMENT_KEY,
            _compute_leaks(docs, benchmark, settings).groupBy("key").agg(*summary),
            build_flags,
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving the input schema."""
    clean_col = unused_name(docs, "_clean")
    with storing(docs.sparkSession):
        leaks = _compute_leaks(docs, benchmark, settings).groupBy("key").count()
        return (
            join_results(
                docs, DOCUMENT_KEY, leaks, lambda col: {clean_col: f"{col} IS NULL"}
            )
            .filter(clean_col)
            .drop(clean_col)
        )
