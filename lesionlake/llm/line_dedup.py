"""Deduplicate repeated runs of lines across a corpus using content-defined chunking. Uses only built-in functions.

A rolling hash covers each pair of adjacent lines. A chunk boundary falls between the two if that hash is a local
minimum or is unique in the corpus. Both rules are position-independent, so a passage gets the same boundaries
wherever it appears, and the second rule also places boundaries exactly at its edges.

Line-level matching misses passages that start or end mid-line, so the remaining text goes through a second,
word-level pass (``passages``).
"""

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import (
    literal,
    named_columns,
    optimizer_barrier,
    struct,
)
from lesionlake.llm.frames import (
    DOCUMENT_KEY,
    WORD,
    join_results,
    let,
    lookup_by_hash,
    unused_name,
    with_sql_columns,
)
from lesionlake.llm.passages import find_repeated_spans, remove_passages
from lesionlake.llm.workspace import Store, workspace
from lesionlake.plans.joins import lookup_join

# Alternative line pattern that also splits on sentence endings. Its matches must cover the text without gaps.
SENTENCE_PATTERN = r"(?s)(?=.).*?(?:\n|[.!?] +|\z)"


def _split_lines(pattern: str | None) -> str:
    """Return SQL that splits ``text`` into lines, keeping newlines. A one-character split is much faster than regex."""
    if pattern:
        return f"regexp_extract_all(text, {literal(pattern)}, 0)"
    with_newlines = (
        r"transform(bare, (line, i) -> IF(i + 1 < size(bare), line || '\n', line))"
    )
    return let(f"array_remove({with_newlines}, '')", bare=r"split(text, '\n')")


def _strip_last_newline(text: str) -> str:
    """Return SQL that drops the final newline byte. Much faster than ``trim`` or regex, which scan the whole string."""
    return rf"IF(endswith({text}, '\n'), string(substring(binary({text}), 1, octet_length({text}) - 1)), {text})"


def _strip_trailing_newlines(text: str) -> str:
    return rf"IF(endswith({text}, '\n\n'), trim(TRAILING '\n' FROM {text}), {_strip_last_newline(text)})"


def _hashed_windows(docs: DataFrame, lines: str, paragraph_words: int) -> DataFrame:
    """Return ``(key, first, last, hash)`` for each pair of adjacent lines and each line that may be a paragraph."""
    may_have_enough_words = rf"substring_index(line, ' ', {paragraph_words}) != line OR contains(line, '\t')"
    is_long = (
        f"octet_length(line) > {2 * paragraph_words} AND ({may_have_enough_words})"
    )
    pair = struct(
        first="i",
        last="i + 1",
        hash="IF(i + 1 < size(hashes), xxhash64(hashes[i], hashes[i + 1]), NULL)",
    )
    paragraph = struct(first="i", last="i", hash=f"IF({is_long}, hashes[i], NULL)")
    hashes = f"transform(lines, line -> xxhash64({_strip_trailing_newlines('line')})) AS hashes"
    hashed = docs.selectExpr("key", f"{optimizer_barrier(lines)} AS lines").selectExpr(
        "*", hashes
    )
    exploded = hashed.selectExpr("key", "hashes", "posexplode(lines) AS (i, line)")
    return exploded.selectExpr("key", f"inline(array({pair}, {paragraph}))").filter(
        "hash IS NOT NULL"
    )


def _find_candidate_chunks(windows: DataFrame, store: Store) -> DataFrame:
    """Return ``(key, first, last)`` for chunks that may be duplicates."""
    windows = store(windows)
    duplicate_hashes = (
        windows.groupBy("hash").count().filter("count > 1").select("hash")
    )
    repeated = store(lookup_by_hash(windows, duplicate_hashes, "left_semi"))
    over_doc = "OVER (PARTITION BY key ORDER BY first)"
    is_boundary = f"lead(first) {over_doc} - lag(first) {over_doc} <=> 2 AND hash < lag(hash) {over_doc} AND hash < lead(hash) {over_doc}"
    pairs = (
        repeated.filter("first < last")
        .selectExpr("*", f"{is_boundary} AS is_boundary")
        .filter("NOT is_boundary")
    )
    runs = pairs.selectExpr("*", f"first - row_number() {over_doc} AS run").groupBy(
        "key", "run"
    )
    paragraphs = repeated.filter("first = last").drop("hash")
    return (
        runs.agg(*named_columns(first="min(first)", last="max(last)"))
        .drop("run")
        .unionByName(paragraphs)
    )


def _find_duplicate_chunks(
    docs: DataFrame,
    chunks: DataFrame,
    lines: str,
    min_bytes: int,
    paragraph_words: int,
    store: Store,
) -> DataFrame:
    """Return the chunks that are byte-for-byte duplicates of an earlier chunk."""
    paragraph_regex = literal(rf"^\s*+(?:\S++\s++){{{paragraph_words}}}\S")
    by_document = chunks.groupBy("key").agg(
        *named_columns(chunks="collect_list(struct(first, last))")
    )
    with_chunks = join_results(
        docs, "key", by_document, lambda match: {"chunks": f"{match}.chunks"}
    )
    chunk_struct = let(
        struct(
            first="chunk.first",
            last="chunk.last",
            content=_strip_trailing_newlines("joined"),
            counts=f"IF(size(own) = 1, own[0] RLIKE {paragraph_regex}, size(filter(own, line -> line RLIKE {WORD})) > 1)",
        ),
        own="transform(sequence(chunk.first, chunk.last), i -> lines[i])",
        joined="array_join(own, '')",
    )
    contents = store(
        with_chunks.filter("chunks IS NOT NULL")
        .selectExpr(
            "key",
            f"inline({let(f'transform(chunks, chunk -> {chunk_struct})', lines=lines)})",
        )
        .filter(f"octet_length(content) >= {min_bytes} AND counts")
    )
    sort_key = "struct(isnull(key.doc_id), key, first)"
    earliest = contents.groupBy("content").agg(
        *named_columns(earliest=f"min({sort_key})", n_copies="count(*)")
    )
    return lookup_join(
        contents, earliest.filter("n_copies > 1"), "content", "inner"
    ).filter(f"{sort_key} > earliest")


def _remove_lines(lines: str, removed: str) -> str:
    remaining_text = let(
        rf"IF(endswith(text, '\n'), rest, {_strip_last_newline('rest')})",
        lines=lines,
        kept=f"array_except(sequence(0, size(lines) - 1), {removed})",
        rest="array_join(transform(kept, i -> lines[i]), '')",
    )
    return f"IF({removed} IS NULL, text, {remaining_text})"


def remove_repeated_chunks(
    docs: DataFrame,
    min_bytes: int = 40,
    paragraph_words: int = 50,
    line_pattern: str | None = None,
    count_column: str = "n_removed_lines",
    passage_column: str = "n_removed_passages",
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence, and count the removed lines and passages.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by line, so duplicates within a document are also
    removed. A chunk needs at least ``min_bytes`` bytes and two non-blank lines to qualify. A line of more than
    ``paragraph_words`` words is treated as an unwrapped paragraph and is also a chunk on its own. A passage of that
    length that appears in an earlier document is removed even if it starts or ends mid-line. Passage matching
    ignores differences in the whitespace between words.

    Null and empty texts are unchanged, and a text with every line removed becomes empty. Rows with the same id
    and text are treated as one document and get the same result. Empty input produces empty output.
    """
    lines = _split_lines(line_pattern)
    result_column = unused_name(docs, "_result")

    def remove_chunks(match: str) -> str:
        return _remove_lines(lines, f"{match}.removed")

    def build_output_columns(match: str) -> dict[str, str]:
        return {
            result_column: optimizer_barrier(
                remove_passages(remove_chunks(match), f"{match}.spans")
            ),
            count_column: f"bigint(coalesce(array_size({match}.removed), 0))",
        }

    with workspace(docs.sparkSession, "lines") as store:
        keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
        with workspace(docs.sparkSession, "chunks") as temp_store:
            chunks = _find_candidate_chunks(
                _hashed_windows(keyed, lines, paragraph_words), temp_store
            )
            duplicates = _find_duplicate_chunks(
                keyed, chunks, lines, min_bytes, paragraph_words, temp_store
            ).groupBy("key")
            removed = store(
                duplicates.agg(
                    *named_columns(
                        removed="array_distinct(flatten(collect_list(sequence(first, last))))"
                    )
                )
            )
        line_deduped = join_results(
            keyed, "key", removed, lambda match: {"text": remove_chunks(match)}
        )
        removals = removed.join(
            find_repeated_spans(line_deduped, paragraph_words, store), "key", "full"
        )
        deduped = join_results(docs, DOCUMENT_KEY, removals, build_output_columns)
    return with_sql_columns(
        deduped,
        text=f"{result_column}.text",
        **{passage_column: f"bigint({result_column}.n_cut)"},
    ).drop(result_column)
