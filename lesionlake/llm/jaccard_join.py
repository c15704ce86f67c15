"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations.

Text is lowercased (A-Z only) and split on ASCII whitespace. Each document becomes the set of its ``width``-word
shingles, stored as 64-bit hashes; a shorter text is a single shingle. Null or blank text has an empty set and never
matches. Exact duplicates form an equivalence class, identified by its smallest ``doc_id``, and are compared once.
A null id identifies a class or group only if it has no other id. Repeated rows are treated as ordinary duplicates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import named_columns
from lesionlake.llm.components import connected_components
from lesionlake.llm.frames import unused_name, with_sql_columns
from lesionlake.llm.prefixes import PrefixScheme
from lesionlake.llm.shingle_sets import DIGEST, index_sets
from lesionlake.llm.workspace import Store, workspace
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics


class _SimilarityIndex:
    """Materialized shingle sets for a corpus, with candidate generation and verification."""

    def __init__(self, docs: DataFrame, threshold: float, width: int, store: Store):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and a shingle must have a word."
            )
        self.scheme = PrefixScheme(Fraction(threshold).limit_denominator(1_000_000))
        self.members, metrics = checkpoint_with_metrics(
            docs.select(
                "doc_id", *named_columns(digest=DIGEST, n_bytes="octet_length(text)")
            ),
            n_bytes="coalesce(sum(n_bytes), 0) + 64 * count(*)",
        )
        classes = self.members.groupBy("digest").agg(
            *named_columns(class_id="min(doc_id)")
        )
        self.classes = store(
            with_sql_columns(classes, set_id="monotonically_increasing_id()")
        )
        self.all_sets = store(
            index_sets(docs, self.classes, metrics["n_bytes"], width, self.scheme)
        )
        self.sets = self.all_sets.filter("commonness IS NOT NULL")

    def hub_candidates(self) -> DataFrame:
        """Pair each set with one hub: the set with the highest ``commonness`` among those sharing a signature."""
        postings = self.sets.selectExpr(
            "set_id", "size", "commonness", "inline(prefix)"
        )
        hubs = postings.groupBy("signature").agg(
            *named_columns(hub="max(struct(commonness, set_id, size, reach))")
        )
        can_meet_threshold = self.scheme.suffices(
            "least(reach, hub.reach)", "size", "hub.size"
        )
        candidates = lookup_join(postings, hubs, "signature", "inner").filter(
            f"set_id != hub.set_id AND {can_meet_threshold}"
        )
        return candidates.groupBy(*named_columns(a="set_id")).agg(
            *named_columns(b="max(hub).set_id")
        )

    def candidates_across(self, components: DataFrame | None = None) -> DataFrame:
        """Return pairs that share a signature and could meet the threshold, unless connected in ``components``.

        Only sets outside a signature's largest component are on the probe side of the join, which avoids
        self-joining a large cluster of near-duplicates that is already connected.
        """
        ranked = self.sets.selectExpr("*", "set_id AS rank")
        if components is not None:
            with_sizes = lookup_join(
                components, components.groupBy("root").count(), "root"
            ).withColumnRenamed("node", "set_id")
            rank_expr = "struct(coalesce(count, 1), coalesce(root, set_id)) AS rank"
            ranked = lookup_join(self.sets, with_sizes, "set_id").selectExpr(
                "*", rank_expr
            )
        postings = ranked.selectExpr("set_id", "size", "rank", "inline(prefix)")
        rank_bounds = (
            postings.groupBy("signature")
            .agg(*named_columns(leader="max(rank)", last="min(rank)"))
            .filter("last < leader")
        )
        probe_postings = lookup_join(
            postings, rank_bounds.drop("last"), "signature", "inner"
        ).filter("rank < leader")
        can_meet_threshold = self.scheme.suffices(
            "least(a.reach, b.reach)", "a.size", "b.size"
        )
        join_condition = F.expr(
            f"a.signature = b.signature AND a.rank < b.rank AND {can_meet_threshold}"
        )
        joined = probe_postings.alias("a").join(postings.alias("b"), join_condition)
        return joined.selectExpr("a.set_id AS a", "b.set_id AS b").distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        for side in "ab":
            tokens = self.sets.selectExpr(
                f"set_id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            candidates = lookup_join(candidates, tokens, side, "inner")
        overlap_expr = (
            "explode(array(size(array_intersect(a_shared, b_shared)))) AS overlap"
        )
        overlaps = candidates.selectExpr("a", "b", "a_size", "b_size", overlap_expr)
        return overlaps.filter(self.scheme.suffices("overlap", "a_size", "b_size"))

    def groups(self) -> DataFrame:
        """Return one row per document with its ``digest`` and a ``leads`` flag marking component representatives."""
        hub_components = connected_components(self.verified(self.hub_candidates()))
        remaining_edges = self.verified(self.candidates_across(hub_components)).select(
            "a", "b"
        )
        roots = connected_components(
            remaining_edges.union(hub_components)
        ).withColumnRenamed("node", "set_id")
        with_sizes = self.classes.join(
            self.all_sets.select("set_id", "size"), "set_id"
        ).join(roots, "set_id", "left")
        with_roots = with_sql_columns(with_sizes, root="coalesce(root, set_id)")
        representatives = with_roots.groupBy("root").agg(
            *named_columns(first="min(struct(isnull(class_id), class_id, digest))")
        )
        return lookup_join(
            self.members, lookup_join(with_roots, representatives, "root"), "digest"
        ).select(
            "doc_id",
            *named_columns(
                n_shingles="size",
                component_id="IF(size = 0, doc_id, first.class_id)",
                class_id="IF(size = 0, doc_id, class_id)",
                leads="size = 0 OR (doc_id <=> first.class_id AND digest = first.digest)",
            ),
            "digest",
        )


def _compute_groups(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    with workspace(docs.sparkSession, "jaccard") as store:
        return checkpoint(_SimilarityIndex(docs, threshold, width, store).groups())


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``class_id``.

    Each set is first verified against one likely hub. Other candidates are verified only if they would connect two
    components, which skips redundant comparisons without changing the result.
    """
    return _compute_groups(docs, threshold, width).drop("leads", "digest")


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return all similar class pairs as ``class_id``, ``partner_id`` (the larger id), ``n_common`` and ``n_either``."""
    with workspace(docs.sparkSession, "jaccard") as store:
        index = _SimilarityIndex(docs, threshold, width, store)
        pairs = index.verified(index.candidates_across())
        for side in "ab":
            pairs = lookup_join(
                pairs,
                index.classes.selectExpr(f"set_id AS {side}", f"class_id AS {side}_id"),
                side,
            )
        id_cols = named_columns(
            class_id="array_sort(array(a_id, b_id))[0]",
            partner_id="array_sort(array(a_id, b_id))[1]",
        )
        return checkpoint(
            pairs.select(
                *id_cols,
                *named_columns(
                    n_common="bigint(overlap)", n_either="a_size + b_size - overlap"
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate to one row per component, keeping the smallest id (ties broken by digest) and all input columns."""
    key_col = unused_name(docs, "_key")
    row_number_col = unused_name(docs, "_place")
    representatives = (
        _compute_groups(docs, threshold, width)
        .filter("leads")
        .selectExpr(f"struct(doc_id, digest) AS {key_col}")
    )
    matched = with_sql_columns(
        docs, **{key_col: f"struct(doc_id, {DIGEST} AS digest)"}
    ).join(representatives, key_col, "left_semi")
    numbered = with_sql_columns(
        matched,
        **{
            row_number_col: f"row_number() OVER (PARTITION BY {key_col} ORDER BY {key_col})"
        },
    )
    return numbered.filter(f"{row_number_col} = 1").drop(key_col, row_number_col)
