"""Connected components by iterative graph contraction.

Each task finds the local components of its edges and labels each with a root node. A node that appears in several local
components links their roots, and those links form the next, smaller graph. Roots are chosen by a hash that changes at
every level, so paths shrink by a constant factor regardless of node IDs, and the number of levels is logarithmic rather
than proportional to the graph's diameter. Edges are never grouped by node, so high-degree nodes do not cause skew.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.operators.joins import Lookup
from gradmart.session import checkpoint

EDGES_PER_PASS = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_pass: int = EDGES_PER_PASS
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected ``edges`` (columns ``a`` and ``b``).

    Nodes must be non-null strings or numbers. A self-loop includes a node without connecting it to others. Each
    ``component`` is identified by an arbitrary member node. A task holds about ``edges_per_pass`` edges in memory at a
    time.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    labels_by_level = []
    for level in itertools.count():
        hashed_edges = edges.select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(level), endpoint).alias(f"{endpoint}_draw")
                for endpoint in "ab"
            ),
        )
        # Sort so that local components are deterministic across task retries.
        local_roots = hashed_edges.sortWithinPartitions("a", "b").mapInArrow(
            lambda batches: _local_components(batches, edges_per_pass),
            f"node {node_type}, root {node_type}",
        )
        # A node has one row per pass it appears in, regardless of its degree.
        labelled = checkpoint(
            local_roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        labels_by_level.append(
            labelled.filter("root = component").select("node", "component").distinct()
        )
        root_edges = labelled.filter("root != component").select(
            F.col("component").alias("a"), F.col("root").alias("b")
        )
        if root_edges.isEmpty():
            break
        edges = root_edges.distinct().repartitionByRange("a", "b")

    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        parent_lookup = Lookup(labels.toDF("component", "merged"), ["component"])
        labels = parent_lookup.attach(level_labels, ["node"]).select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def shared_key_edges(memberships: DataFrame, key_col: str, node_col: str) -> DataFrame:
    """Connect nodes that share a non-null ``key_col`` value, using one edge per membership rather than per pair."""
    members = memberships.filter(F.col(key_col).isNotNull()).select(
        key_col, F.col(node_col).alias("b")
    )
    node_bounds = members.groupBy(key_col).agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    hub_lookup = Lookup(node_bounds.filter("a != last").drop("last"), [key_col])
    return (
        hub_lookup.attach(members.distinct(), ["b"], "inner")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def _local_components(
    batches: Iterator[pa.RecordBatch], edges_per_pass: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= edges_per_pass:
            yield from _find_roots(pa.Table.from_batches(buffer)).to_batches()
            buffer, edge_count = [], 0
    if edge_count:
        yield from _find_roots(pa.Table.from_batches(buffer)).to_batches()


def _find_roots(edges: pa.Table) -> pa.Table:
    """Map each node in ``edges`` to its root, the node with the lowest hash in its component."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    hashes = pa.chunked_array(edges["a_draw"].chunks + edges["b_draw"].chunks)
    nodes = pc.unique(endpoints.take(pc.sort_indices(hashes)))
    a, b = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)

    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.table({"node": nodes, "root": nodes.take(parent)})
