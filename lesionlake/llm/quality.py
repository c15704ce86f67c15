"""Score document quality by histogram distance from a per-language reference. Uses only built-in functions.

All document metrics are computed row by row, so no text is shuffled. Only word counts are shuffled, to find
each language's most common words.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import (
    array,
    double,
    literal,
    named_columns,
    struct,
)
from lesionlake.llm.frames import WORD, join_results, let, unused_name, with_sql_columns
from lesionlake.llm.workspace import storing

_TEXT = "coalesce(text, '')"
_LANGUAGE = "coalesce(lang, '')"
_WORDS = f"regexp_extract_all({_TEXT}, {WORD}, 0)"
# The text with spaces and lowercase or caseless letters removed, typically about 5% of the original.
_MARKS = f"regexp_replace({_TEXT}, {literal(r'[a-z \p{Ll}\p{Lo}\p{M}]+')}, '')"
_N_WHITE = rf"octet_length({_TEXT}) - octet_length(replace({_TEXT}, ' ')) + regexp_count(marks, '\\s')"
# Uppercase letters, digits, sentence punctuation and !/?. The remaining classes are symbols, whitespace and letters.
_MARK_CLASSES = (r"\p{Lu}", r"\p{N}", r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]""", r"[!?]")


@dataclass(frozen=True)
class DivergenceLimit:
    """Maximum ``distance`` between a histogram and its reference. ``chance / count`` is added to the squared limit
    to allow for sampling noise. Histograms with fewer than ``min_count`` items are not checked.
    """

    distance: float
    min_count: int
    chance: float

    def exceeded(self, distance: str, count: str) -> str:
        max_distance = f"sqrt({double(self.distance**2)} + try_divide({double(self.chance)}, {count}))"
        return (
            f"(({count} >= {self.min_count} AND {distance} > {max_distance}) <=> true)"
        )


CHARACTER_LIMIT = DivergenceLimit(distance=0.18, min_count=100, chance=15)
WORD_LIMIT = DivergenceLimit(distance=0.3, min_count=50, chance=6)


def _class_counts() -> str:
    """Return SQL for the character count of each class. Requires ``marks`` and ``n_white`` in scope."""
    n_symbols = "n_marks - aggregate(counted, 0, (total, n) -> total + n)"
    return let(
        f"concat(counted, array({n_symbols}, n_white, length({_TEXT}) - n_marks - n_white))",
        counted=array(
            f"regexp_count(marks, {literal(pattern)})" for pattern in _MARK_CLASSES
        ),
        n_marks=r"length(regexp_replace(marks, '\\s', ''))",
    )


def _common_word_histogram(common_words: str) -> str:
    """Return SQL for the count of each common word in ``words``, preceded by the total count of all other words."""
    return let(
        "array_prepend(counts, size(words) - size(found))",
        listed=f"array_join({common_words}, ',')",
        found="filter(transform(words, word -> find_in_set(word, listed)), rank -> rank > 0)",
        ranks="array_join(transform(found, rank -> char(rank)), '')",
        counts=f"transform({common_words}, (word, i) -> size(found) - octet_length(replace(ranks, char(i + 1))))",
    )


def _normalize_counts(counts: str) -> str:
    total = "aggregate(counts, 0D, (total, n) -> total + n)"
    return let(
        "transform(counts, n -> try_divide(n, total))", counts=counts, total=total
    )


def jensen_shannon_distance(first: str, second: str) -> str:
    """Return SQL for the Jensen-Shannon distance (0 to 1) between two histograms, which is null if either is empty."""
    kl_term = "IF({0} = 0, 0, {0} * log2(2 * {0} / (p + q)))".format
    terms = f"zip_with({_normalize_counts(first)}, {_normalize_counts(second)}, (p, q) -> {kl_term('p')} + {kl_term('q')})"
    return f"sqrt(abs(aggregate({terms}, 0D, (total, term) -> total + term)) / 2)"


def _filter_adjacent_duplicates(sorted_array: str, key_template: str) -> str:
    """Return SQL that keeps the elements whose key equals a neighbour's. ``key_template`` formats the key's SQL."""
    prev_key, key, next_key = (
        key_template.format(element)
        for element in ("get(ordered, i - 1)", "each", "get(ordered, i + 1)")
    )
    return let(
        f"filter(ordered, (each, i) -> {prev_key} = {key} OR {next_key} = {key})",
        ordered=sorted_array,
    )


def _count_words_in_repeated_ngrams() -> str:
    """Return SQL that counts the ``words`` covered by a 5-gram that occurs more than once.

    Hashing rules out most texts and then most 5-grams. Only the remaining candidates are compared word for word.
    A 5-gram's hash is stored at the index of its last word, and is null if the 5-gram would start before the text.
    """
    combine_hashes = "zip_with({0}, array_repeat(bigint(NULL), {2}) || {1}, (own, before) -> own ^ (before << {2}))".format
    packed_hashes = "sort_array(transform(windows, (hash, last) -> shiftleft(shiftright(hash, 31), 31) | last))"
    ngram_text = (
        f"concat_ws(' ', {', '.join(f'words[last - {offset}]' for offset in range(5))})"
    )
    sorted_ngrams = f"sort_array(transform(suspects, last -> named_struct('spelled', {ngram_text}, 'last', last)))"
    n_covered = let(
        "aggregate(gains, 0, (total, gain) -> total + gain)",
        suspects=f"transform({_filter_adjacent_duplicates(packed_hashes, 'shiftright({}, 31)')}, each -> int(each & {2**31 - 1}))",
        repeated=f"sort_array({_filter_adjacent_duplicates(sorted_ngrams, '{}.spelled')}.last)",
        gains="transform(repeated, (last, i) -> least(5, last - get(repeated, i - 1)))",
    )
    n_repeat_words = let(
        f"IF(size(array_distinct(windows)) - 1 = size(words) - 4, 0, {n_covered})",
        ones="transform(words, word -> xxhash64(word))",
        twos=combine_hashes("ones", "ones", 1),
        fours=combine_hashes("twos", "twos", 2),
        windows=combine_hashes("fours", "ones", 4),
    )
    return f"IF(size(words) > 5, {n_repeat_words}, 0)"


def fit_references(
    docs: DataFrame, n_common_words: int = 20, min_documents: int = 10
) -> DataFrame:
    """Compute ``class_shares``, ``common_words`` and ``word_counts`` for each ``lang`` with enough non-empty texts.

    Each class share is the median across documents, making it robust to low-quality outliers. Rounding to three
    decimals bounds the median's memory usage. The first word count is the total of all uncommon words.
    """
    if not 0 < n_common_words < 128:
        raise ValueError("There must be 1 to 127 common words.")
    histogram = let(_class_counts(), marks=_MARKS, n_white=_N_WHITE)
    shares = docs.filter("text != ''").select(
        *named_columns(
            lang=_LANGUAGE, shares=f"explode(array({_normalize_counts(histogram)}))"
        )
    )
    medians = array(
        f"median(round(shares[{i}], 3))" for i in range(len(_MARK_CLASSES) + 3)
    )
    char_stats = shares.groupBy("lang").agg(
        *named_columns(n_documents="count(*)", class_shares=medians)
    )

    # Common words are looked up in a comma-separated list, so words with a comma become null and only add to the total.
    words = docs.select(*named_columns(lang=_LANGUAGE, word=f"explode({_WORDS})"))
    counts = words.groupBy(
        "lang", *named_columns(word="IF(contains(word, ','), NULL, word)")
    ).count()
    rank = "row_number() OVER (PARTITION BY lang ORDER BY isnull(word), count DESC, word) AS rank"
    top_words = (
        counts.selectExpr("*", rank)
        .filter(f"rank <= {n_common_words} AND word IS NOT NULL")
        .groupBy("lang")
    )
    word_stats = top_words.agg(
        *named_columns(
            top="array_sort(collect_list(struct(rank, word, count)))",
            n_common="sum(count)",
        )
    )
    totals = counts.groupBy("lang").agg(*named_columns(n_words="sum(count)"))
    joined = (
        char_stats.filter(f"n_documents >= {min_documents}")
        .join(word_stats, "lang")
        .join(totals, "lang")
    )
    word_counts = "IF(lang = '', NULL, array_prepend(top.count, n_words - n_common))"
    return joined.select(
        "lang",
        "class_shares",
        *named_columns(common_words="top.word", word_counts=word_counts),
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    characters: DivergenceLimit = CHARACTER_LIMIT,
    words: DivergenceLimit = WORD_LIMIT,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add count metrics, ``char_distance``, ``word_distance`` and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
    repeated 5-grams). ``base_failed`` is set if there are too few words or too many repeated ones. A document is
    kept if it passes that check and both divergence limits. By default, references are fitted on ``docs``.

    Null text is treated as empty: its counts are 0, its distances are null and it fails. A null ``lang`` could be any
    language, so only the character distance applies. For a language without a reference, the distances are null and
    only the count checks apply. Duplicate rows get identical results, and empty input produces empty output.
    """
    metrics_column = unused_name(docs, "_quality")
    fields = {
        "n_words": "bigint(size(words))",
        "word_chars": f"bigint(length({_TEXT}) - n_white)",
        "n_symbols": "bigint(regexp_count(marks, '[#*$%&|<>]'))",
        "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
        "n_repeat_words": "bigint(n_repeat_words)",
        "base_failed": "base_failed",
        "kept": f"NOT (base_failed OR {characters.exceeded('char_distance', f'length({_TEXT})')} "
        f"OR {words.exceeded('word_distance', 'size(words)')})",
        "char_distance": "char_distance",
        "word_distance": "word_distance",
    }

    def build_metrics(reference: str) -> dict[str, str]:
        metrics = let(
            struct(**fields),
            words=_WORDS,
            marks=_MARKS,
            lines=rf"filter(split({_TEXT}, '\n'), line -> line RLIKE {WORD})",
            n_white=_N_WHITE,
            n_repeat_words=_count_words_in_repeated_ngrams(),
            base_failed=f"size(words) < {min_words} OR 100L * n_repeat_words > {max_repeat_percent}L * size(words)",
            class_counts=_class_counts(),
            word_counts=_common_word_histogram(f"{reference}.common_words"),
            char_distance=jensen_shannon_distance(
                "class_counts", f"{reference}.class_shares"
            ),
            word_distance=jensen_shannon_distance(
                "word_counts", f"{reference}.word_counts"
            ),
        )
        return {metrics_column: f"explode(array({metrics}))"}

    with storing(docs.sparkSession):
        by_language = (
            fit_references(docs) if references is None else references
        ).withColumnRenamed("lang", "key")
        scored = join_results(docs, _LANGUAGE, by_language, build_metrics)
    return with_sql_columns(
        scored, **{name: f"{metrics_column}.{name}" for name in fields}
    ).drop(metrics_column)
