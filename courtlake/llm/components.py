"""Connected components of a distributed graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.layout import materialize, join_lookup

EDGE_SCHEMA = "node bigint, parent bigint"
MAX_LINKS_IN_MEMORY = 1 << 20

_EDGE_COLUMNS = ["node", "parent"]


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array so each non-root node points to its component's minimum id."""
    nodes, inverse = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    unmerged = inverse.reshape(2, -1)
    while (unmerged := unmerged[:, unmerged[0] != unmerged[1]]).size:
        np.minimum.at(roots, unmerged.max(axis=0), unmerged.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[unmerged]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def contract_edge_batches(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into stars in bounded memory, preserving connectivity.

    A node whose edges are contiguous ends up with one edge, wherever the buffer is flushed.
    """
    buffer, size = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        size += edges.shape[1]
        if size >= MAX_LINKS_IN_MEMORY:
            contracted = contract_to_stars(np.hstack(buffer))
            is_last_node = contracted[0] == edges[0, -1]
            yield pa.record_batch(list(contracted[:, ~is_last_node]), _EDGE_COLUMNS)
            buffer, size = [contracted[:, is_last_node]], 0
    if buffer:
        yield pa.record_batch(list(contract_to_stars(np.hstack(buffer))), _EDGE_COLUMNS)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given (``node``, ``parent``) edges.

    Returns ``node`` and ``root``. Roots and isolated nodes are omitted.

    Each iteration contracts the edges within a partition, then points every node at its grandparent
    (pointer jumping), so the iteration count is logarithmic in a component's diameter. Edges are
    partitioned by their larger endpoint, which avoids skew even with a giant component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edge_batches(
            np.stack([batch["node"], batch["parent"]]) for batch in batches
        )

    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            by_node.mapInArrow(contract_partition, EDGE_SCHEMA), "links"
        )
        if _are_disjoint_stars(edges):
            return edges.withColumnRenamed("parent", "root")
        parent_edges = edges.select(
            F.col("node").alias("parent"), F.col("parent").alias("above")
        )
        grandparents = parent_edges.groupBy("parent").agg(F.min("above").alias("above"))
        joined = join_lookup(
            edges,
            materialize(grandparents, "grandparents"),
            ["parent"],
            "left",
            ["node"],
        )
        edges = joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("ends")
    )
    return degrees.filter("is_child = 1 AND ends > 1").count() == 0
