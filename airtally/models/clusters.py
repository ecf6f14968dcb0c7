"""K-means clustering of cities by climate and pollution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from airtally.functions.numeric import round_for_comparison
from airtally.functions.sql import aggregate, array, derive, literal, project
from airtally.operators.lineage import checkpoint_with_metrics
from airtally.schema import MEASURES

# Differences between means below this threshold are floating-point noise from summation order.
EPSILON = 1e-9


def cluster_cities(
    readings: DataFrame, k: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return each city's cluster and distance to its centroid, and the centroids in the original units.

    A city's feature vector holds its mean of each measure, standardised across cities. The result has
    ``k`` non-empty clusters, or one per distinct feature vector if there are fewer than ``k``.
    """
    features_df = _build_city_features(readings)
    distinct_vectors = [
        row.description
        for row in features_df.select("description").distinct().take(k + 1)
    ]
    if len(distinct_vectors) > k:
        vectors_df = features_df.select(
            array_to_vector("description").alias("features")
        )
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005).fit(vectors_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        centroids = sorted(distinct_vectors)
    assignments_df = _assign_clusters(
        features_df, centroids, min(k, len(distinct_vectors))
    )

    mean_exprs = {name: f"avg({name})" for name in MEASURES}
    centroid = array(f"avg(description[{i}])" for i in range(len(MEASURES)))
    clusters_df = aggregate(
        assignments_df, "cluster_id", n_cities="count(*)", **mean_exprs, centre=centroid
    )
    # There are at most k clusters, so they are always small enough to broadcast.
    joined_df = assignments_df.join(
        clusters_df.select("cluster_id", "centre").hint("broadcast"), "cluster_id"
    )
    return (
        project(
            joined_df,
            "city",
            "cluster_id",
            "n_readings",
            centre_distance=_euclidean_distance_expr("centre"),
        ),
        clusters_df.drop("centre"),
    )


def _build_city_features(readings: DataFrame) -> DataFrame:
    city_means_df, stats = checkpoint_with_metrics(
        aggregate(
            readings,
            "city",
            n_readings="count(*)",
            **{m: f"avg({m})" for m in MEASURES},
        ),
        **{f"mean_{m}": f"avg({m})" for m in MEASURES},
        **{f"std_{m}": f"coalesce(stddev_pop({m}), 0)" for m in MEASURES},
    )

    def z_score_expr(name: str) -> str:
        mean = stats[f"mean_{name}"]
        std = stats[f"std_{name}"]
        return (
            round_for_comparison(f"({name} - {literal(mean)}) / {literal(std)}")
            if std > EPSILON
            else "0D"
        )

    return derive(city_means_df, description=array(map(z_score_expr, MEASURES)))


def _assign_clusters(
    features_df: DataFrame, centroids: list[list[float]], k: int
) -> DataFrame:
    """Assign each city to its nearest centroid, reseeding from the farthest city until no cluster is empty."""
    while True:
        centroids_expr = f"CAST({array(array(map(literal, c)) for c in centroids)} AS ARRAY<ARRAY<DOUBLE>>)"
        distances_df = derive(
            features_df,
            distances=f"transform({centroids_expr}, c -> {_euclidean_distance_expr('c')})",
        )
        assignments_df, metrics = checkpoint_with_metrics(
            derive(
                distances_df,
                cluster_id="int(array_position(distances, array_min(distances))) - 1",
            ),
            used="collect_set(cluster_id)",
            farthest="max_by(description, array_min(distances))",
        )
        if len(metrics["used"]) == k:
            return assignments_df
        centroids = [centroids[i] for i in sorted(metrics["used"])] + [
            metrics["farthest"]
        ]


def _euclidean_distance_expr(centroid: str) -> str:
    squared_diffs = (
        f"pow(description[{i}] - {centroid}[{i}], 2)" for i in range(len(MEASURES))
    )
    return f"sqrt({' + '.join(squared_diffs)})"
