"""An exact nearest-neighbour self-join for low-dimensional vectors.

Space is partitioned into cells with roughly equal row counts. Each point first searches its own
cell to get an upper bound on the neighbour distance, then searches only the cells within that
radius. This gives exact results without an all-pairs comparison.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.boxes import KDTree, knn_search
from courtlake.operators.ranking import top_per_group
from courtlake.operators.skew import join_group_summary
from courtlake.sources.scratch import materialize

MAX_CELLS = 20_000
SAMPLES_PER_CELL = 16


def nearest_neighbours(
    points: DataFrame, count: int, cell_rows: int = 1024
) -> DataFrame:
    """Find the ``count`` nearest other rows for each materialized row of ``id`` and ``vector``.

    Returns ``id``, ``place``, ``neighbour`` and Euclidean ``distance``; ties go to the smaller id.
    """
    k = count + 1
    # Identical vectors cannot be split across cells. Only their k smallest ids can be neighbours,
    # so keep those and run a single query per distinct vector, using the smallest id.
    candidates = top_per_group(points, ["vector"], ["id"], k)
    tree = _build_spatial_partitions(points, cell_rows, k)
    indexed_points = materialize(
        _replicate_to_cells(
            candidates.selectExpr("id", "vector", "place = 1 AS asks", "0D AS radius"),
            tree,
        )
    )
    queries = indexed_points.where("asks").selectExpr("id", "vector", "cell")
    unbounded_queries = queries.withColumn("radius", F.lit(float("inf")))
    local_matches = materialize(
        _search_within_cells(unbounded_queries, indexed_points, k)
    )

    radii = local_matches.groupBy("id").agg(
        F.expr(f"if(count(*) = {k}, max(distance), double('Infinity')) AS radius")
    )
    replicated_queries = _replicate_to_cells(
        queries.withColumnRenamed("cell", "home").join(radii, "id"), tree
    )
    cross_cell_matches = _search_within_cells(
        replicated_queries.where("cell <> home"), indexed_points, k
    )

    distance_order = ["distance", "neighbour"]
    top_matches = top_per_group(
        local_matches.unionByName(cross_cell_matches), ["id"], distance_order, k
    )
    matches_by_vector = top_matches.join(queries, "id").select(
        "vector", *distance_order
    )
    neighbours = join_group_summary(
        points, matches_by_vector, ["vector"], "inner"
    ).where("neighbour <> id")
    return top_per_group(neighbours, ["id"], distance_order, count).select(
        "id", "place", "neighbour", "distance"
    )


def _build_spatial_partitions(points: DataFrame, cell_rows: int, k: int) -> KDTree:
    """Build a k-d tree from a bounded sample. Sampling affects partition balance, not results."""
    samples_per_cell = max(SAMPLES_PER_CELL, k)
    cell_rows = max(cell_rows, points.count() // MAX_CELLS, samples_per_cell)
    sample = (
        points.select("vector")
        .sample(fraction=samples_per_cell / cell_rows, seed=0)
        .distinct()
    )
    vectors = sample.limit(2 * MAX_CELLS * samples_per_cell).toArrow()["vector"]
    return KDTree(np.array(vectors.to_pylist()), samples_per_cell)


def _replicate_to_cells(points: DataFrame, tree: KDTree) -> DataFrame:
    """Replicate each row to every ``cell`` within its ``radius``."""

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            overlaps = list(
                tree.touched(np.stack(batch.vector), batch.radius.to_numpy())
            )
            cell_ids, row_indices = zip(*overlaps)
            replicated = batch.iloc[np.concatenate(row_indices)]
            yield replicated.assign(
                cell=np.repeat(cell_ids, [len(indices) for indices in row_indices])
            )

    return points.mapInPandas(replicate, f"{points.schema.toDDL()}, cell bigint")


def _search_within_cells(
    queries: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest points within its radius and assigned cell."""

    def search_cell(
        queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or candidates_pdf.empty:
            return pd.DataFrame()
        distances, neighbour_ids = knn_search(
            np.stack(candidates_pdf.position),
            candidates_pdf.resident.to_numpy(),
            np.stack(queries_pdf.vector),
            queries_pdf.radius.to_numpy(),
            k,
        )
        is_match = np.isfinite(distances)
        query_ids = np.repeat(queries_pdf.id.to_numpy(), is_match.sum(axis=1))
        return pd.DataFrame(
            {
                "id": query_ids,
                "neighbour": neighbour_ids[is_match],
                "distance": distances[is_match],
            }
        )

    candidates = indexed_points.selectExpr(
        "cell AS own_cell", "id AS resident", "vector AS position"
    )
    cogrouped = queries.groupBy("cell").cogroup(candidates.groupBy("own_cell"))
    return cogrouped.applyInPandas(
        search_cell, "id bigint, neighbour bigint, distance double"
    )
