"""Tests that prefix filtering has no false negatives and that pairs and groups match a brute-force comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lesionlake.llm.components import connected_components
from lesionlake.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from lesionlake.llm.prefixes import PrefixScheme
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, split, words
from tests.samples import make_dataframe
from tests.test_lost_tasks import fail_first_attempt


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = split(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts: list, threshold_pct: int, width: int
) -> list[tuple]:
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    overlaps = (
        (a, b, len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in pairs
    )
    return [
        pair
        for pair in overlaps
        if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def smallest_reachable(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        min_label, max_label = sorted([labels[a], labels[b]])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def corpus() -> list:
    rng = random.Random(3)
    base = words(rng, 120)
    chain = words(rng, 300)
    numbered = [f"w{n}" for n in range(14)]
    passages = [words(rng, 25) for _ in range(5)]
    edited = [
        [rng.choice("xyz") if rng.random() < 0.025 else word for word in base]
        for _ in range(90)
    ]
    sliding_windows = [chain[start : start + 100] for start in range(0, 200, 9)]
    concatenated = [
        sum(rng.sample(passages, rng.randint(1, 4)), []) for _ in range(120)
    ]
    boundary_cases = [numbered, numbered[:12], numbered[3:]]
    texts = [
        " ".join(tokens)
        for tokens in edited + sliding_windows + concatenated + boundary_cases
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "words two",
        "É",
        "é",
        texts[0].upper(),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_components_despite_task_failures(
    spark, corpus, without_broadcasts
):
    labels = smallest_reachable(len(corpus), brute_force_similar_pairs(corpus, 80, 5))
    expected = [
        (
            doc_id,
            len(shingles(text, 5)),
            labels[doc_id],
            corpus.index(text) if split(text) else doc_id,
        )
        for doc_id, text in enumerate(corpus)
    ]
    assert_same_rows(
        near_duplicate_groups(fail_first_attempt(documents(spark, corpus))), expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, corpus):
    canonical_ids = set(map(corpus.index, corpus))
    expected = [
        pair
        for pair in brute_force_similar_pairs(corpus, 60, 3)
        if canonical_ids.issuperset(pair[:2])
    ]
    assert_same_rows(find_similar_pairs(documents(spark, corpus), 0.6, 3), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    scheme = PrefixScheme(threshold, pair_level=2, triple_level=3)
    for _ in range(400):
        union_size = int(rng.integers(1, 200))
        overlap = scheme.least_overlap(union_size)
        tokens = rng.integers(0, 2**63, union_size)
        levels = np.sort(rng.integers(rng.integers(1, 4), 4, union_size))
        # Use the worst case half of the time: all non-shared tokens sort first.
        positions = (
            rng.permutation(union_size)
            if rng.random() < 0.5
            else np.arange(union_size)[::-1]
        )
        split_index = rng.integers(overlap, union_size + 1)
        index_sets = np.sort(positions[:split_index]), np.sort(
            [*positions[:overlap], *positions[split_index:]]
        )
        left, right = (
            dict(scheme.signatures(len(indices), tokens[indices], levels[indices]))
            for indices in index_sets
        )
        assert any(
            min(bound, right.get(signature, 0)) >= overlap
            for signature, bound in left.items()
        )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    def get_shared_signatures(level: int) -> set:
        token_sets = np.arange(1, 51), np.array([1, *range(1001, 1050)])
        left, right = (
            dict(
                PrefixScheme(Fraction(4, 5)).signatures(50, tokens, np.full(50, level))
            )
            for tokens in token_sets
        )
        return left.keys() & right.keys()

    assert get_shared_signatures(level=1) and not get_shared_signatures(level=6)


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(170, n) for n in range(100, 200)]
        + [(70, 71), (71, 70), (80, 80)]
    )
    roots = dict(
        connected_components(
            make_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=40
        ).collect()
    )
    labels = smallest_reachable(200, edges)
    assert roots.keys() == {node for edge in edges for node in edge}
    assert (
        len({(root, labels[node]) for node, root in roots.items()})
        == len(set(roots.values()))
        == 4
    )
