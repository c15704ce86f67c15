"""Prefix filtering with k-wise token signatures. Any two similar sets share at least one signature.

Tokens follow one global order, rarest first. A rare token is a signature on its own. Frequent tokens are partitioned
into groups, and a signature combines k tokens from one group, which is far more selective. A set that shares no
signature can match at most k - 1 tokens per group; the number of tokens it must be missing is the prefix's
coverage. The prefix is extended until its coverage makes the similarity threshold unreachable for such a set.

See Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

# Cap the group count at 1/8 of the required overlap. Each group costs 1 + 2 tokens of coverage, so enough remain.
_OVERLAP_PER_GROUP = 8
_SIGNATURE_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class PrefixScheme:
    """Indexes tokens in pairs from a set frequency of ``2 ** pair_level`` and in triples from ``2 ** triple_level``."""

    threshold: Fraction
    pair_level: int = 5
    triple_level: int = 12

    def least_overlap(self, size: int) -> int:
        """Return a set's minimum overlap with any similar set, which is also the minimum size of that set."""
        return math.ceil(self.threshold * size)

    def suffices(self, overlap: str, first_size: str, second_size: str) -> str:
        """Return a SQL predicate for whether an overlap meets the Jaccard threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{overlap} * {denominator + numerator}L >= {numerator}L * ({first_size} + {second_size})"

    def signatures(
        self, size: int, tokens: np.ndarray, levels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each signature of a set with the maximum possible overlap if no earlier signature is shared.

        ``tokens`` are the ordered tokens that also occur in other sets, and ``levels`` is ``floor(log2(frequency))``
        for each of them. A pair of sets uses the group count of the smaller set.
        """
        arities = (
            1 + (levels >= self.pair_level).astype(int) + (levels >= self.triple_level)
        )
        for scale in range(
            self._scale(self.least_overlap(size)), self._scale(size) + 1
        ):
            scale_arities = arities if scale else np.ones_like(arities)
            yield from self._extend_prefix(
                size,
                tokens.tolist(),
                scale_arities.tolist(),
                n_groups=(1 << scale) // 2,
            )

    def _scale(self, size: int) -> int:
        return (self.least_overlap(size) // _OVERLAP_PER_GROUP).bit_length()

    def _extend_prefix(
        self, size: int, tokens: list[int], arities: list[int], n_groups: int
    ) -> Iterator[tuple[int, int]]:
        max_overlap = len(tokens)
        required_overlap = self.least_overlap(size)
        groups = defaultdict(list)
        for token, arity in zip(tokens, arities):
            if max_overlap < required_overlap:
                return
            group_tokens = groups[arity, token % n_groups] if arity > 1 else []
            for other_tokens in combinations(group_tokens, arity - 1):
                yield (token + sum(other_tokens)) & _SIGNATURE_MASK, max_overlap
            group_tokens.append(token)
            max_overlap -= len(group_tokens) >= arity
