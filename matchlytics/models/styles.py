"""Cluster frequent players into play styles by running k-means on their average metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop, struct

from matchlytics.scratch import materialize

FEATURE_COLUMNS = ("kda", "damagePerMinute", "goldPerMinute", "visionScorePerMinute")
NUM_CLUSTERS = 5
MIN_PLAYER_GAMES = 10
SEED = 7

# Relative tolerance below which differences between means are floating-point noise from summation order.
EPSILON = 1e-12


def compute_player_means(
    participants: DataFrame, min_games: int = MIN_PLAYER_GAMES
) -> DataFrame:
    """Average the features per player over games with no null features, requiring at least ``min_games``."""
    return (
        participants.dropna(subset=list(FEATURE_COLUMNS))
        .groupBy("puuid")
        .agg(
            count("*").alias("games"),
            *(avg(name).alias(name) for name in FEATURE_COLUMNS),
        )
        .filter(col("games") >= min_games)
    )


def cluster_play_styles(
    participants: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return :func:`compute_player_means` with a zero-based ``cluster`` assigned from the standardised means."""
    players = materialize(compute_player_means(participants))
    stats = players.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    if stats[0] == 0:
        return players.withColumn("cluster", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev > EPSILON * abs(mean) else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats[1:])
    ]
    points = players.withColumn("point", array(*standardised))
    return points.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(points, num_clusters))["cluster"]
    ).drop("point")


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means centroids, or return the distinct points if there are at most ``num_clusters`` of them.

    The fallback is needed because Spark's k-means fails unless it can initialise every centroid.
    """
    distinct_rows = points.select("point").distinct().take(num_clusters + 1)
    if len(distinct_rows) <= num_clusters:
        return sorted(row.point for row in distinct_rows)
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_clusters, seed=SEED, initSteps=num_clusters, maxIter=100).fit(
        vectors
    )
    return _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Replace the centroid of each empty cluster with the point farthest from its nearest centroid."""
    for _ in range(2 * num_clusters):
        clusters = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(F.max(struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        distance, point = max(row.farthest for row in clusters)
        centroids = [
            centroids[cluster_id]
            for cluster_id in sorted(row.cluster for row in clusters)
        ]
        if len(centroids) == num_clusters or distance == 0:
            break
        centroids.append(point)
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def distance_struct_sql(cluster_id: int, centroid: list[float]) -> str:
        distance = " + ".join(
            f"pow(point[{axis}] - ({value}D), 2)" for axis, value in enumerate(centroid)
        )
        return f"named_struct('distance', {distance}, 'cluster', {cluster_id})"

    return expr(
        f"array_min(array({', '.join(distance_struct_sql(*entry) for entry in enumerate(centroids))}))"
    )
