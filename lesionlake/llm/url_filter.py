"""Classify URLs by rules, falling back to character language models. Uses only built-in Spark functions.

One Markov model is trained on the URLs that the rules allow and another on those they block. Witten-Bell smoothing
interpolates all context lengths, giving more weight to frequently observed contexts. A URL's score is the
per-character log-likelihood ratio. Held-out URLs that match a rule are used to calibrate it to a probability.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.expressions import double, literal, named_columns
from lesionlake.llm.frames import join_results, with_sql_columns
from lesionlake.llm.workspace import Store, workspace
from lesionlake.plans.joins import broadcast_if_small, lookup_join

VERDICTS = ("allow", "block")
CALIBRATION_FOLDS = 5

_URL = "coalesce(url, '')"
_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
# Printable ASCII without uppercase letters and with all digits mapped to 0, plus the end marker.
_N_SYMBOLS = 95 - 26 - 9 + 1


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a small number of ``(verdict, host, path)`` tuples."""
    structs = ", ".join(f"struct({', '.join(map(literal, rule))})" for rule in rules)
    array_type = "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"
    return spark.sql(f"SELECT inline(CAST(array({structs}) AS {array_type}))")


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``ruling`` by joining on each domain suffix of the host."""
    valid_rules = rules.filter(f"verdict IN {VERDICTS} AND host != ''")
    rule_lookup = broadcast_if_small(
        valid_rules.select(
            *named_columns(
                domain=_ascii_lower("host"),
                prefix="coalesce(path, '')",
                ruling="verdict",
            )
        )
    )
    max_depth = rule_lookup.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains = f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    candidates = urls.selectExpr("*", f"explode({domains}) AS domain").join(
        rule_lookup, "domain", "left"
    )
    match_expr = "struct(length(domain || prefix), ruling, domain || prefix AS rule)"
    best_matches = candidates.groupBy(*urls.columns).agg(
        *named_columns(
            best=f"max({match_expr}) FILTER (WHERE startswith(path, prefix))"
        )
    )
    return best_matches.select(*urls.columns, "best.rule", "best.ruling")


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into character n-grams of length ``order + 1``. ``A`` pads the start and ``Z`` marks the end."""
    normalized = (
        "regexp_replace(regexp_replace(lower(key), '[^ -~]', ' '), '[0-9]', '0')"
    )
    padded = urls.selectExpr(
        "*", f"binary(repeat('A', {order}) || {normalized} || 'Z') AS symbols"
    )
    exploded = padded.selectExpr(
        "*", f"explode(sequence(1, length(symbols) - {order})) AS place"
    )
    return exploded.selectExpr(
        *urls.columns, f"string(substring(symbols, place, {order + 1})) AS gram"
    )


def _compute_ngram_weights(urls: DataFrame, order: int, store: Store) -> DataFrame:
    """Compute each n-gram's log ratio of P(last symbol | context) between the allow and block models."""
    count_exprs = {
        verdict: f"count_if(ruling = '{verdict}' AND NOT held_out)"
        for verdict in VERDICTS
    }
    counts = store(
        _explode_ngrams(urls, order).groupBy("gram").agg(*named_columns(**count_exprs))
    )
    suffixes = counts.selectExpr(
        "*",
        f"explode(transform(sequence(1, {order + 1}), n -> right(gram, n))) AS suffix",
    )
    totals = suffixes.groupBy("suffix").agg(
        *named_columns(**{verdict: f"sum({verdict})" for verdict in VERDICTS})
    )
    context_window = "OVER (PARTITION BY left(suffix, length(suffix) - 1))"
    stats_exprs = {
        verdict: f"struct({verdict} AS hits, sum({verdict}) {context_window} AS total, "
        f"count_if({verdict} > 0) {context_window} AS kinds)"
        for verdict in VERDICTS
    }
    suffix_stats = lookup_join(
        suffixes.select("gram", "suffix"),
        totals.select("suffix", *named_columns(**stats_exprs)),
        "suffix",
    )
    backoff_chains = suffix_stats.groupBy("gram").agg(
        *named_columns(
            chain="array_sort(collect_list(struct(length(suffix), allow, block)))"
        )
    )
    interpolated = "IF(step.total = 0, shorter, (step.hits + step.kinds * shorter) / (step.total + step.kinds))"
    allow_log_prob, block_log_prob = (
        f"ln(aggregate(chain.{verdict}, 1D / {_N_SYMBOLS}, (shorter, step) -> {interpolated}))"
        for verdict in VERDICTS
    )
    return backoff_chains.selectExpr(
        "gram", f"{allow_log_prob} - {block_log_prob} AS weight"
    )


def _fit_calibration(scored: DataFrame) -> str:
    """Return SQL for P(block | score), assuming equal class priors and Gaussian scores with a shared variance."""
    moments = named_columns(
        mean="avg(score)", variance="var_pop(score)", n_urls="count(*)"
    )
    summary = (
        scored.filter("ruling IS NOT NULL")
        .rollup("ruling", "held_out")
        .agg(*moments)
        .collect()
    )
    class_stats = {
        (row.ruling, row.held_out): row
        for row in summary
        if row.n_urls > 1 or not row.held_out
    }
    for held_out in (True, None):
        allowed, blocked = (
            class_stats.get((verdict, held_out)) for verdict in VERDICTS
        )
        if allowed and blocked:
            if allowed.mean <= blocked.mean:
                break
            slope = (allowed.mean - blocked.mean) / max(
                (allowed.variance + blocked.variance) / 2, 1e-6
            )
            return f"1 / (1 + exp({double(slope)} * (score - {double((allowed.mean + blocked.mean) / 2)})))"
    return double(None)


def classify_urls(
    pages: DataFrame, rules: DataFrame, order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` of each row's ``url``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest match takes precedence, and ties resolve to block. Rules without a host or a known verdict are
    ignored. ``order`` is the maximum context length in characters.

    A null URL, or one without ``://``, has an empty host and path. Duplicate URLs are counted and classified once.
    With too few held-out URLs, calibration uses all URLs that match a rule. If the rules produce only one verdict,
    or the scores do not separate the two classes, the probability is null and unmatched URLs are allowed.
    """
    url_columns = named_columns(
        host=_ascii_lower(f"regexp_extract(key, {_HOST_AND_PATH}, 1)"),
        path=f"regexp_extract(key, {_HOST_AND_PATH}, 2)",
        held_out=f"crc32(key) % {CALIBRATION_FOLDS} = 0",
    )
    output_columns = ("host", "path", "rule", "verdict", "score", "block_probability")
    with workspace(pages.sparkSession, "urls") as store:
        urls = store(
            _apply_rules(
                pages.selectExpr(f"{_URL} AS key").select("key", *url_columns), rules
            )
        )
        weighted = lookup_join(
            _explode_ngrams(urls, order),
            broadcast_if_small(_compute_ngram_weights(urls, order, store)),
            "gram",
        )
        scores = weighted.groupBy("key").agg(
            *named_columns(score="double(avg(CAST(weight AS DECIMAL(12, 9))))")
        )
        scored = store(urls.join(scores, "key"))
        classified = with_sql_columns(
            with_sql_columns(scored, block_probability=_fit_calibration(scored)),
            verdict=f"coalesce(ruling, IF(block_probability > {double(threshold)}, 'block', 'allow'))",
        )
        return join_results(
            pages,
            _URL,
            classified.select("key", *output_columns),
            lambda result_col: {n: f"{result_col}.{n}" for n in output_columns},
        )
