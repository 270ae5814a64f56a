"""Compute the connected components of a graph from its edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from tierwise.operators.lookups import Lookup
from tierwise.runtime import materialize, materialize_with_count

# Target number of edges that a task processes at a time.
EDGES_PER_TASK = 1_000_000


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of the ``num_nodes`` nodes with the lowest node index in its component."""
    root = np.arange(num_nodes)
    while True:
        left, right = root[left], root[right]
        roots_differ = left != right
        if not roots_differ.any():
            return root
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of each ``graph`` with a ``component``, identified by one of its nodes.

    ``edges`` has the columns ``graph``, ``node`` and ``other``. Each task contracts its bucket of
    edges to stars. If a node belongs to several stars, their roots are linked in a smaller graph,
    which is solved recursively. Roots are chosen pseudo-randomly, so even a long chain shrinks
    geometrically. Edges are bucketed by both endpoints to avoid skew from high-degree nodes.
    """
    edges, edge_count = materialize_with_count(
        edges.select("graph", "node", "other").distinct()
    )
    num_buckets = math.ceil(edge_count / EDGES_PER_TASK)
    bucket = pmod(xxhash64("node", "other", lit(edge_count)), lit(max(num_buckets, 1)))
    priorities = {
        f"{end}_lot": xxhash64(end, lit(edge_count)) for end in ("node", "other")
    }
    bucketed = edges.withColumns({"share": bucket, **priorities})
    schema = edges.withColumnRenamed("other", "component").schema
    stars = materialize(
        bucketed.groupBy("graph", "share").applyInArrow(_contract_to_stars, schema)
    )
    if num_buckets <= 1:
        return stars

    priority = xxhash64("component", lit(edge_count))
    parents = Lookup.of(
        stars.groupBy("graph", "node").agg(
            min_by("component", priority).alias("parent")
        )
    )
    contracted_edges = (
        parents.join_to(stars, ["graph", "node"])
        .filter(col("component") != col("parent"))
        .select("graph", col("component").alias("node"), col("parent").alias("other"))
    )
    parent_components = connected_components(contracted_edges).withColumnRenamed(
        "node", "parent"
    )
    component = coalesce("component", "parent").alias("component")
    labelled = Lookup.of(parent_components).join_to(
        parents.table, ["graph", "parent"], "left"
    )
    return materialize(labelled.select("graph", "node", component))


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Map each node to the node with the lowest priority hash in its local component."""
    endpoints = pa.chunked_array(
        [*edges["node"].chunks, *edges["other"].chunks]
    ).combine_chunks()
    priorities = np.concatenate(
        [edges["node_lot"].to_numpy(), edges["other_lot"].to_numpy()]
    )
    sort_order = np.argsort(priorities, kind="stable")
    encoded = endpoints.take(sort_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[sort_order] = encoded.indices.to_numpy()
    nodes = encoded.dictionary
    roots = label_local_components(len(nodes), *np.split(node_indices, 2))
    graph = pa.repeat(edges["graph"][0], len(nodes))
    return pa.table({"graph": graph, "node": nodes, "component": nodes.take(roots)})
