"""Distributed connected components using iterative edge contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import rebatch_by_group
from tickerloom.llm.frames import Materializer, join_with_skew, stored

# Each task contracts about a million edges per batch.
CONTRACTION_BYTES = 16 * 2**20


def connected_components(
    input_edges: DataFrame, materialize: Materializer = stored
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its connected component.

    The input is an edge list with two long columns. Root nodes get no output row.

    Each iteration redirects every edge to the minimum neighbour of its smaller endpoint (pointer
    jumping), repartitions by node, and contracts each partition's edges into stars. Long paths
    shrink by at least half per iteration. After the first contraction, a high-degree node is the
    smaller endpoint of its edges, so it is only used in aggregations and joins.
    """
    edges = materialize(
        _repartition_and_contract(
            _contract_edges(input_edges.toDF("node", "root"), "node", "root")
        )
    )
    while not _is_star_forest(edges):
        min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        joined = join_with_skew(edges, min_neighbors, ["root"], "left")
        edges = materialize(
            _repartition_and_contract(
                joined.select("node", F.coalesce("onward", "root").alias("root"))
            )
        )
    return edges


def min_value_per_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node's ``value`` with its component's minimum. Input rows must be distinct."""
    nodes_with_roots = with_roots(nodes, components)
    min_values = nodes_with_roots.groupBy("root").agg(F.min("value").alias("value"))
    return join_with_skew(nodes_with_roots.drop("value"), min_values, ["root"]).drop(
        "root"
    )


def with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``root``, defaulting to the node itself if it has no row in ``components``."""
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and each one's minimum reachable node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(edges: DataFrame, *group_keys: str) -> DataFrame:
    """Contract each partition's edges into stars, keeping equal ``group_keys`` in one batch.

    Sorting makes the batches deterministic, so a retried task reproduces the output that
    downstream tasks may already have read.
    """

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _to_star_edges, rebatch_by_group(batches, group_keys, CONTRACTION_BYTES)
        )

    return edges.sortWithinPartitions("node", "root").mapInArrow(
        contract, "node long, root long"
    )


def _repartition_and_contract(edges: DataFrame) -> DataFrame:
    return _contract_edges(edges.repartition("node"), "node")


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, roots = find_local_roots(edges["node"].to_numpy(), edges["root"].to_numpy())
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("down"), F.count("*").alias("total")
    )
    return degrees.filter("down > 0 AND total > 1").isEmpty()
