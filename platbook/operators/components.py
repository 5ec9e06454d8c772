"""Connected components by randomized contraction.

Each iteration ranks the nodes randomly and merges every node into the lowest-ranked node known to be connected to it.
Using direct neighbors alone would remove a constant fraction of the nodes (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020), so the iteration count is logarithmic even for a long chain, and the graph
never grows. Each task also runs union-find on the edges in its own partition, which saves most iterations.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.sizing import SizedFrame, lookup_join, checkpoint_and_measure

# Maximum number of Arrow batches of edges that a task buffers in memory.
BATCHES_AT_A_TIME = 64
# Larger partitions let a task merge more nodes locally, so partitions are coalesced as the graph shrinks.
EDGES_PER_TASK = 200_000


def build_star_edges(frame: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node in its group, which connects the group without all pairs."""
    members = frame.select(group_col, F.col(node_col).alias("a")).dropna()
    hubs = (
        members.groupBy(group_col)
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    return lookup_join(members, hubs.drop("last"), [group_col], "inner").select(
        "a", "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge ``(a, b)`` to another node.

    Each component is labeled with its smallest node.
    """
    graph = checkpoint_and_measure(_simplify_edges(edges))
    merges = []
    for iteration in count():
        n_tasks = 1 + graph.rows // EDGES_PER_TASK
        coalesced = graph.frame.coalesce(n_tasks)
        # Use each seed twice: a hub first takes its lowest-ranked neighbor's label, then its other neighbors merge in.
        merges.append(
            checkpoint_and_measure(
                _find_merge_targets(coalesced, seed=iteration // 2).coalesce(n_tasks)
            )
        )
        graph = checkpoint_and_measure(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(coalesced, "a", merges[-1]), "b", merges[-1]
                )
            ).coalesce(n_tasks)
        )
        if graph.rows == 0:
            break

    # The last iteration has the fewest nodes, so compose the merge mappings in reverse order.
    roots = merges.pop()
    while merges:
        roots = checkpoint_and_measure(
            _relabel_nodes(merges.pop().frame, "target", roots)
        )
    labels = roots.frame.groupBy("target").agg(F.min("node").alias("component"))
    return lookup_join(roots.frame, labels, ["target"], "inner").select(
        "node", "component"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash across its partition-local components."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffer := list(islice(batches, BATCHES_AT_A_TIME)):
            nodes = pa.concat_arrays(
                [batch[col] for col in "ab" for batch in buffer]
            ).dictionary_encode()
            hashes = np.empty(len(nodes.dictionary), np.int64)
            hashes[nodes.indices.to_numpy()] = np.concatenate(
                [batch[f"draw_{col}"] for col in "ab" for batch in buffer]
            )
            order = np.argsort(hashes)
            a, b = np.argsort(order)[nodes.indices.to_numpy()].reshape(2, -1)
            parent = np.arange(len(order))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            arrays = [
                nodes.dictionary.take(order),
                pa.array(hashes[order[parent]]),
                nodes.dictionary.take(order[parent]),
            ]
            yield pa.record_batch(arrays, ["node", "draw", "target"])

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) as draw_a", f"xxhash64({seed}, b) as draw_b"
    )
    candidates = hashed_edges.mapInArrow(
        find_local_roots, f"node {node_type}, draw bigint, target {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("draw", "target"))["target"].alias("target")
    )


def _relabel_nodes(frame: DataFrame, column: str, merges: SizedFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = merges._replace(
        frame=merges.frame.selectExpr(f"node as {column}", "target as _merged")
    )
    return (
        lookup_join(frame, targets, [column])
        .withColumn(column, F.coalesce("_merged", column))
        .drop("_merged")
    )
