"""Player similarity search and archetype clustering based on per-minute stats."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.operators.neighbours import nearest_neighbours
from courtlake.schemas import Table
from courtlake.session import run_concurrently
from courtlake.sources.scratch import materialize
from courtlake.sources.store import TableStore

STYLE_STATS = ["points", "reb", "ast", "stl", "tov", "fg3a"]

ARCHETYPES = Table(
    "player_archetype",
    {
        "archetype": "int",
        "players": "bigint",
        **{f"mean_{stat}": "double" for stat in STYLE_STATS},
    },
    key=["archetype"],
)


def build_player_profiles(player_games: DataFrame, min_games: int = 20) -> DataFrame:
    """Return ``games`` and a ``vector`` of per-minute ``STYLE_STATS`` z-scores per eligible player."""
    rates = materialize(
        player_games.filter("minutes > 0")
        .dropna(subset=["minutes", *STYLE_STATS])
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            *[F.expr(f"sum({stat}) / sum(minutes) AS {stat}") for stat in STYLE_STATS],
        )
        .filter(F.col("games") >= min_games)
    )
    moments = rates.selectExpr(
        *[f"(avg({s}), stddev_pop({s}))" for s in STYLE_STATS]
    ).first()
    z_scores = [
        _z_score(stat, *mean_stddev) for stat, mean_stddev in zip(STYLE_STATS, moments)
    ]
    return rates.select("player_id", "games", F.array(*z_scores).alias("vector"))


def find_similar_players(player_profiles: DataFrame, count: int = 5) -> DataFrame:
    """Find the exact nearest neighbours of each player's profile across all leagues."""
    points = player_profiles.selectExpr("player_id AS id", "vector")
    return nearest_neighbours(points, count).withColumnsRenamed(
        {"id": "player_id", "neighbour": "similar_player_id"}
    )


def cluster_archetypes(
    store: TableStore,
    player_profiles: DataFrame,
    num_clusters: int = 5,
    restarts: int = 4,
) -> DataFrame:
    """Cluster the profiles with k-means and write each cluster's size and centroid to ``store``.

    Returns each player's ``archetype`` and ``distance`` to its centroid.
    """
    assignments = materialize(_fit_best_kmeans(player_profiles, num_clusters, restarts))
    means = [
        F.avg(F.col("vector")[i]).alias(f"mean_{stat}")
        for i, stat in enumerate(STYLE_STATS)
    ]
    with store.change() as draft:
        cluster_size = F.count("*").alias("players")
        draft.replace(
            ARCHETYPES, assignments.groupBy("archetype").agg(cluster_size, *means)
        )
    squared_diffs = [
        f"power(vector[{i}] - mean_{stat}, 2)" for i, stat in enumerate(STYLE_STATS)
    ]
    # Safe to broadcast: the table has one row per cluster.
    return assignments.join(
        F.broadcast(store.read(ARCHETYPES)), "archetype"
    ).selectExpr(
        "player_id",
        "games",
        "archetype",
        f"sqrt({' + '.join(squared_diffs)}) AS distance",
    )


def _z_score(stat: str, mean: float | None, stddev: float | None) -> Column:
    """Standardise a stat, returning 0 if it is constant up to floating-point error."""
    if not stddev or stddev < 1e-12 * abs(mean):
        return F.lit(0.0)
    return (F.col(stat) - mean) / stddev


def _fit_best_kmeans(
    player_profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    """Assign clusters from the best of several seeded runs to guard against poor local optima."""
    distinct_vectors = (
        player_profiles.select("vector")
        .distinct()
        .orderBy("vector")
        .limit(num_clusters + 1)
    )
    vectors = [row.vector for row in distinct_vectors.collect()]
    if len(vectors) <= num_clusters:
        # Too few points to initialise k-means, so each distinct vector is its own cluster.
        centroids = F.lit(vectors).cast("array<array<double>>")
        cluster_id = F.array_position(centroids, F.col("vector")).cast("int") - 1
        return player_profiles.withColumn("archetype", cluster_id)
    features = player_profiles.withColumn("features", array_to_vector("vector"))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="archetype"
        )
        for seed in range(restarts)
    ]
    models = run_concurrently(
        features.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
