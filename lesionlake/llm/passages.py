"""Word-level stage of line deduplication, for passages that start or end mid-line. Uses only built-in functions.

A window is a run of words of the minimum passage length. Its anchor is the n-gram, a third of the window long, that
starts with the lowest word hash, with ties going to the leftmost (winnowing). The anchor depends only on the window's
words, so equal windows have equal anchors, however they are punctuated. Adjacent windows usually share an anchor,
so there are few to aggregate.

Every window whose anchor also occurs in another document is hashed and paired with the earliest window with that
hash. Enough pairs to cover all matched words are then compared byte for byte, so a hash collision never removes text.
Overlapping or adjacent matches are merged into a passage.

Spans are word offsets from ``start`` (inclusive) to ``stop`` (exclusive).
"""

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import named_columns, struct
from lesionlake.llm.frames import join_results, let, lookup_by_hash
from lesionlake.llm.workspace import Store
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.ordering import with_running_aggregate

# Tokenize like frames.WORD. A one-character split is much faster than a regex, which few texts need.
_HAS_RARE_WHITESPACE = " OR ".join(
    f"contains(text, chr({ord(char)}))" for char in "\t\v\f\r"
)
_NORMALIZED_TEXT = rf"IF({_HAS_RARE_WHITESPACE}, regexp_replace(text, r'[\x09-\x0D]', ' '), replace(text, '\n', ' '))"
_WORDS = f"array_remove(split({_NORMALIZED_TEXT}, ' '), '')"
_EXCERPT = "array_join(slice(words, start + 1, stop - start), ' ')"
# Exceeds the word count of any 2 GB text, so a segment id and a word offset can be packed into one integer.
_MAX_SEGMENT_WORDS = 1 << 30


def _window_starts(values: str, width: int, step: int = 1) -> str:
    """Return SQL that emits a row per ``step``-th window start. Unlike a lambda, exploding supports codegen."""
    return f"explode(IF(size({values}) >= {width}, sequence(0, size({values}) - {width}, {step}), NULL))"


def _filter_shared_hashes(hashed: DataFrame, store: Store) -> DataFrame:
    """Keep the rows whose ``hash`` occurs in more than one document."""
    hashed = store(hashed)
    by_hash = hashed.selectExpr("hash", "xxhash64(key) AS holder").groupBy("hash")
    shared = by_hash.agg(*named_columns(is_shared="min(holder) < max(holder)")).filter(
        "is_shared"
    )
    return lookup_by_hash(hashed, shared.select("hash"), "left_semi")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    window_spec = "PARTITION BY key ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.selectExpr("*", f"coalesce(start > {prev_max_stop}, true) AS opens")
    runs = flagged.selectExpr(
        "*", f"count_if(opens) OVER ({window_spec}) AS run"
    ).groupBy("key", "run")
    merged = runs.agg(*named_columns(start="int(min(start))", stop="int(max(stop))"))
    return merged.groupBy("key").agg(
        *named_columns(spans="sort_array(collect_list(struct(start, stop)))")
    )


def _select_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Return each anchor's ``hash`` and a span covering the windows that select it."""
    anchor_length = max(width // 3, 1)
    n_candidates = width - anchor_length + 1
    hashed = docs.selectExpr("key", f"transform({_WORDS}, word -> hash(word)) AS ranks")
    # The anchor changes when its first word, which wins ties, leaves the window, or when a lower hash enters. In both
    # cases that word ranks below all remaining candidates. Most of those are shared by a whole block of windows, so
    # their minimum (core) is computed once per block.
    step = max(n_candidates // 4, 1)
    blocks = hashed.selectExpr("*", f"{_window_starts('ranks', width, step)} AS block")
    with_core_min = blocks.selectExpr(
        "*", f"array_min(slice(ranks, block + {step}, {n_candidates - step})) AS core"
    )
    starts = f"explode(sequence(block, least(block + {step - 1}, size(ranks) - {width}))) AS start"
    edge_min = f"least(get(ranks, start - 1) - 1L, ranks[start + {n_candidates - 1}])"
    margin_mins = [
        f"array_min(slice(ranks, start + {offset}, {step - 1}))"
        for offset in (1, n_candidates - step + 1)
    ]
    is_below_core = (
        f"(get(ranks, start - 1) <= core OR ranks[start + {n_candidates - 1}] < core)"
    )
    is_new_anchor = f"start = 0 OR coalesce({is_below_core} AND {edge_min} < least({', '.join(margin_mins)}), true)"
    first_windows = with_core_min.selectExpr("*", starts).filter(is_new_anchor)
    candidates = f"slice(ranks, start + 1, {n_candidates})"
    anchors = first_windows.selectExpr(
        "*",
        f"start + int(array_position({candidates}, array_min({candidates}))) - 1 AS place",
    )
    anchor_columns = named_columns(
        stop=f"least(place + {width}, size(ranks))",
        hash=f"xxhash64(slice(ranks, place + 1, {anchor_length}))",
    )
    return anchors.select("key", "start", *anchor_columns)


def _extract_anchor_segments(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the ``text``, id (``stretch``) and offset (``origin``) of each segment covered by the anchors' windows.

    Segment ids are assigned in document order, nulls last, and ``document`` is the id of the document's first segment.
    There are so many windows that they should only carry and compare these integer surrogate keys.
    """
    with_totals = with_running_aggregate(
        _merge_spans(anchors),
        "n_so_far",
        "sum",
        "size(spans)",
        ["isnull(key.doc_id)", "key"],
    )
    numbered = with_totals.selectExpr(
        "key", "spans", "n_so_far - size(spans) AS document"
    )
    joined = join_results(
        docs,
        "key",
        numbered,
        lambda match: {name: f"{match}.{name}" for name in ("spans", "document")},
    )
    tokenized = joined.filter("spans IS NOT NULL").selectExpr(
        "key", "document", "spans", f"{_WORDS} AS words"
    )
    spans = tokenized.selectExpr("*", "posexplode(spans) AS (nth, span)").select(
        "*", "span.*"
    )
    return spans.select(
        "key",
        "document",
        *named_columns(stretch="document + nth", origin="start", text=_EXCERPT),
    )


def _hashed_windows(segments: DataFrame, width: int) -> DataFrame:
    """Return ``(document, position, hash)`` for every window. Positions sort by segment and then by start offset."""
    hashes = "transform(split(text, ' '), word -> xxhash64(word)) AS hashes"
    starts = f"{_window_starts('hashes', width)} AS start"
    windows = segments.selectExpr("document", "stretch", hashes).selectExpr("*", starts)
    position = f"stretch * {_MAX_SEGMENT_WORDS} + start AS position"
    return windows.selectExpr(
        "document", position, f"xxhash64(slice(hashes, start + 1, {width})) AS hash"
    )


def _find_candidate_matches(windows: DataFrame, width: int) -> DataFrame:
    """Collect, per segment, the ``spans`` whose hash occurs in an earlier document and the earlier spans they match."""
    is_later = f"document > earliest DIV {_MAX_SEGMENT_WORDS}"
    hash_stats = windows.groupBy("hash").agg(
        *named_columns(earliest="min(position)", document="max(document)")
    )
    later_windows = lookup_by_hash(
        windows, hash_stats.filter(is_later).drop("document"), "inner"
    ).filter(is_later)
    # Among windows that start less than one window width apart, the first and last cover all the others.
    endpoints = "array(min(position), min_by(earliest, position), max(position), max_by(earliest, position))"
    blocks = later_windows.groupBy(*named_columns(block=f"position DIV {width}")).agg(
        *named_columns(ends=endpoints)
    )
    positions = blocks.selectExpr("explode(ends) AS position")
    start = f"int(position % {_MAX_SEGMENT_WORDS})"
    spans = named_columns(
        spans=f"collect_set({struct(start=start, stop=f'{start} + {width}')})"
    )
    return positions.groupBy(
        *named_columns(stretch=f"position DIV {_MAX_SEGMENT_WORDS}")
    ).agg(*spans)


def _verify_matches(
    segments: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Return ``(key, start, stop)`` for the candidates whose exact words occur in an earlier document."""
    tokenized = segments.join(candidates, "stretch").selectExpr(
        "* EXCEPT (text)", "split(text, ' ') AS words"
    )
    excerpt = named_columns(
        content=_EXCERPT, start="origin + start", stop="origin + stop"
    )
    contents = store(
        tokenized.selectExpr("*", "inline(spans)").select("key", "document", *excerpt)
    )
    earliest = contents.groupBy("content").agg(*named_columns(earliest="min(document)"))
    duplicates = lookup_join(contents, earliest, "content", "inner").filter(
        "document > earliest"
    )
    return duplicates.select("key", "start", "stop")


def find_repeated_spans(
    docs: DataFrame, word_threshold: int, store: Store
) -> DataFrame:
    """Return, per ``(key, text)`` document, the sorted ``spans`` of long passages that occur in an earlier document."""
    width = word_threshold + 1
    segments = store(
        _extract_anchor_segments(
            docs, _filter_shared_hashes(_select_anchors(docs, width), store)
        )
    )
    windows = store(_hashed_windows(segments, width))
    return _merge_spans(
        _verify_matches(segments, _find_candidate_matches(windows, width), store)
    )


def remove_passages(text: str, spans: str) -> str:
    """Return SQL for a struct of ``text`` with ``spans`` removed and ``n_cut``, the number of removed spans.

    Each removal also drops the preceding spaces or, if there are none, the following whitespace.
    """
    trimmed_part = let(
        "IF(i < size(cuts), rtrim(rest), rest)",
        rest=r"IF(i = 0 OR endswith(get(parts, i - 1), ' '), part, regexp_replace(part, '^\\s+', ''))",
    )
    retained_part = let(
        r"concat_ws('', slice(gapped, since + 1, upto - since), regexp_extract(get(gapped, upto), '^\\s*', 0))",
        since="coalesce(get(cuts, i - 1).stop, 0)",
        upto="coalesce(get(cuts, i).start, size(gapped))",
    )
    deduped = let(
        struct(
            text=f"array_join(transform(parts, (part, i) -> {trimmed_part}), '')",
            n_cut="size(cuts)",
        ),
        whole=text,
        cuts=spans,
        # Each word with its leading whitespace, followed by any whitespace after the last word.
        gapped=r"regexp_extract_all(whole, '\\s*+\\S*+', 0)",
        parts=f"transform(sequence(0, size(cuts)), i -> {retained_part})",
    )
    return f"IF({spans} IS NULL, {struct(text=text, n_cut='0')}, {deduped})"
