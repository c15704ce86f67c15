"""Connected components by iterative graph contraction."""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import named_columns
from lesionlake.llm.words import window_hashes
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.scratch import checkpoint, checkpoint_with_metrics
from lesionlake.plans.tasks import Batches, map_batches

EDGES_PER_TASK = 250_000


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    parent = np.arange(n_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _contract_partition(batches: Batches, depth: int) -> Batches:
    """Contract the components within one partition. Roots are chosen by hash so chains of increasing ids also shrink."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns], axis=1)
        for batch in batches
    ]
    if edges:
        endpoints = np.concatenate(edges).ravel()
        hashes = window_hashes(
            window_hashes(endpoints.view(np.uint64), 1) + np.uint64(depth), 1
        )
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[
            _find_component_roots(node_indices[::2], node_indices[1::2], len(nodes))
        ]
        yield pa.record_batch({"node": nodes, "root": roots})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to a ``root``, the representative node of its component.

    Edges are split into partitions of about ``links_per_task``, and a high-degree node may span several of them.
    Each task contracts its partition. Nodes shared between partitions then connect the local roots into a smaller
    graph, which is solved recursively. The expected number of rounds is logarithmic in the longest chain's length.
    """
    edges, metrics = checkpoint_with_metrics(edges.select("a", "b"), n_links="count(*)")
    contract = functools.partial(_contract_partition, depth=depth)
    n_partitions = math.ceil(metrics["n_links"] / links_per_task)
    if n_partitions <= 1:
        return checkpoint(
            map_batches(edges.coalesce(1), contract, "node bigint, root bigint")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    partitioned_edges = symmetric_edges.repartitionByRange(
        n_partitions, F.xxhash64("a", F.lit(depth)), "b"
    )
    local_roots = checkpoint(
        map_batches(partitioned_edges, contract, "node bigint, root bigint")
    )
    node_roots = local_roots.groupBy("node").agg(
        *named_columns(a=f"min_by(root, xxhash64(root, {depth}))")
    )
    root_edges = (
        lookup_join(local_roots, node_roots, "node")
        .filter("a != root")
        .selectExpr("a", "root AS b")
        .distinct()
    )
    global_roots = connected_components(
        root_edges, links_per_task, depth + 1
    ).withColumnRenamed("node", "a")
    return checkpoint(
        lookup_join(node_roots, global_roots, "a").selectExpr(
            "node", "coalesce(root, a) AS root"
        )
    )
