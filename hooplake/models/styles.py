"""Per-minute style profiles, similarity search and archetype clustering for established players."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, transform

from hooplake.analytics.players import sum_complete_stats
from hooplake.operators.filters import distinct_values
from hooplake.operators.neighbours import nearest_neighbours
from hooplake.sources.storage import materialize

STYLE_STATS = ("pts", "x3pa", "trb", "ast", "stl", "blk")
ESTABLISHED_MINUTES = 500


def style_profiles(
    stints: DataFrame, min_minutes: float = ESTABLISHED_MINUTES
) -> DataFrame:
    """Return ``mp`` and z-scores of the per-minute ``STYLE_STATS`` for each established player."""
    rates = materialize(
        sum_complete_stats(stints, ["player_id"], ["mp", *STYLE_STATS])
        .filter((col("mp") >= min_minutes) & (col("mp") > 0))
        .selectExpr(
            "player_id", "mp", *[f"{stat} / mp AS {stat}" for stat in STYLE_STATS]
        ),
        "rates",
    )
    # A rate is uninformative if it is constant or extreme values overflow its standard deviation.
    validity_sql = "min({0}) < max({0}) AND stddev_pop({0}) > 0 AND stddev_pop({0}) < double('inf')"
    moments = rates.selectExpr(
        *[
            f"struct(avg({stat}), stddev_pop({stat}), {validity_sql.format(stat)})"
            for stat in STYLE_STATS
        ]
    ).first()
    z_scores = {
        stat: (col(stat) - mean) / stddev if is_valid else lit(0.0)
        for stat, (mean, stddev, is_valid) in zip(STYLE_STATS, moments)
    }
    return rates.withColumns(z_scores)


def similar_players(stints: DataFrame, k: int = 5) -> DataFrame:
    """Return each established player's ``k`` nearest neighbours by profile, across all leagues."""
    points = (
        style_profiles(stints)
        .select("player_id", array(*STYLE_STATS))
        .toDF("id", "vector")
    )
    return nearest_neighbours(points, k).toDF(
        "player_id", "place", "similar_id", "distance"
    )


def player_archetypes(stints: DataFrame, k: int = 5) -> DataFrame:
    """Cluster established players into ``k`` archetypes, with ``distance`` to the cluster mean."""
    profiles = style_profiles(stints)
    centroids = array(
        *[lit(list(centroid)) for centroid in _fit_centroids(profiles, k)]
    )
    distances = transform(centroids, _distance)
    assigned = profiles.withColumn("gaps", distances).selectExpr(
        *profiles.columns, "int(array_position(gaps, array_min(gaps))) - 1 AS archetype"
    )
    means = assigned.groupBy("archetype").agg(
        array(*map(avg, STYLE_STATS)).alias("mean")
    )
    return assigned.join(broadcast(means), "archetype", "left").select(
        "player_id", "mp", "archetype", _distance(col("mean")).alias("distance")
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[Sequence[float]]:
    """Fit k-means centroids. MLlib fails unless initialisation finds ``k`` distinct profiles."""
    distinct_profiles = distinct_values(profiles, *STYLE_STATS).take(k + 1)
    if len(distinct_profiles) <= k:
        return sorted(distinct_profiles) or [[0.0] * len(STYLE_STATS)]
    estimator = KMeans(k=k, seed=0, initSteps=k - 1, maxIter=30, tol=0.02)
    model = estimator.fit(
        profiles.select(array_to_vector(array(*STYLE_STATS)).alias("features"))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _distance(point: Column) -> Column:
    """Return the Euclidean distance from a row's profile to the array column ``point``."""
    return sqrt(
        sum((col(stat) - point[axis]) ** 2 for axis, stat in enumerate(STYLE_STATS))
    )
