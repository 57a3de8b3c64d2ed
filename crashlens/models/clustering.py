"""K-means on unscaled features: fitting, cluster assignment and cluster summaries.

MLlib's k-means does not accept initial centers, and its own initialization ignores weights. On
count-weighted patterns that wastes centers on rare outliers, so this module implements the fit as
a loop of aggregations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crashlens.functions.draws import uniform
from crashlens.functions.sql import array, literal, name_at, eval_once, quote
from crashlens.functions.vectors import assemble_features, squared_distance
from crashlens.models.training import TrainingSet
from crashlens.operators.frames import create_local_df, summarize
from crashlens.session import map_concurrently

MAX_ITERATIONS = 20
SEEDED_FIT_TOLERANCE = 1e-4

CLUSTERS_DDL = "cluster_id int, center array<double>, n_rows bigint, cost double, total_cost double"


@dataclass(frozen=True)
class Centers:
    """Cluster centers, indexed by `cluster_id`."""

    features: Sequence[str]
    points: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest center's `cluster_id` and `squared_distance`. Ties go to the lowest id.

        Returns an empty DataFrame if there are no centers.
        """
        if not self.points:
            return df.limit(0).selectExpr(
                "*", "0 AS cluster_id", "0D AS squared_distance"
            )
        distance_cols = [
            f"_distance_{cluster_id}" for cluster_id in range(len(self.points))
        ]
        for point, col_name in zip(self.points, distance_cols):
            df = df.selectExpr(
                "*",
                f"{eval_once(squared_distance(self.features, point))} AS {col_name}",
            )
        min_distance = f"array_min({array(distance_cols)})"
        return df.selectExpr(
            "*",
            f"int(array_position({array(distance_cols)}, {min_distance})) - 1 AS cluster_id",
            f"{min_distance} AS squared_distance",
        ).drop(*distance_cols)


def fit_kmeans(training: TrainingSet, k: int, seed: int) -> Centers:
    """Fit `k` centers from a seeded initialization, or fewer if there are fewer distinct vectors."""
    return fit_kmeans_for(training, [k], seed)[k]


def fit_kmeans_for(
    training: TrainingSet, k_values: Sequence[int], seed: int
) -> dict[int, Centers]:
    """Fit k-means concurrently for each of `k_values`, sharing one k-means++ initialization."""
    initial = init_kmeans_plus_plus(training, max(k_values), seed)

    def fit(k: int) -> Centers:
        return refine_centers(
            training,
            Centers(initial.features, initial.points[:k]),
            SEEDED_FIT_TOLERANCE,
        )

    return dict(
        zip(k_values, map_concurrently(training.patterns.sparkSession, fit, k_values))
    )


def init_kmeans_plus_plus(training: TrainingSet, k: int, seed: int) -> Centers:
    """Sample initial centers, weighting rows by squared distance to the nearest chosen center."""
    features = training.features
    centers = Centers(features, [])
    candidates_df = training.patterns.selectExpr("*", "1D AS squared_distance")
    for step in range(k):
        rand_expr = uniform(f"start:{seed}:{step}", [*features, "label"])
        # Weighted sampling: an exponential key is smallest with probability proportional to its rate.
        sampling_key = f"-ln({rand_expr}) / (n_rows * squared_distance)"
        point_expr = (
            f"min(struct({sampling_key}, {assemble_features(features)} AS point)).point"
        )
        point = (
            candidates_df.filter("squared_distance > 0")
            .selectExpr(point_expr)
            .first()[0]
        )
        if point is None:
            break
        centers = Centers(features, [*centers.points, point])
        candidates_df = centers.assign(training.patterns)
    return centers


def init_centers_along_feature(
    training: TrainingSet, feature: str, values: Sequence[float]
) -> Centers:
    """Return one center per value: the mean vector with `feature` set to that value."""
    if not training.n_rows:
        return Centers(training.features, [])
    sums = map(sum, zip(*training.totals.sums))
    mean = {
        name: total / training.n_rows for name, total in zip(training.features, sums)
    }
    points = [list((mean | {feature: float(value)}).values()) for value in values]
    return Centers(training.features, points)


def refine_centers(
    training: TrainingSet, centers: Centers, tolerance: float = 0.0
) -> Centers:
    """Refine centers with Lloyd's algorithm, leaving the centers of empty clusters unchanged.

    Stops after `MAX_ITERATIONS`, or once the relative cost reduction would be at most `tolerance`.
    """
    mean_expr = array(
        f"sum(double({quote(f)}) * n_rows) / sum(n_rows)" for f in training.features
    )
    for _ in range(MAX_ITERATIONS):
        clusters = summarize(
            centers.assign(training.patterns),
            ["cluster_id"],
            f"{mean_expr} AS mean",
            "sum(n_rows) AS n_rows",
            "sum(n_rows * squared_distance) AS cost",
        ).collect()
        points = centers.points
        improvement = sum(
            c.n_rows * math.dist(c.mean, points[c.cluster_id]) ** 2 for c in clusters
        )
        if improvement <= tolerance * sum(c.cost for c in clusters):
            break
        means = {cluster.cluster_id: cluster.mean for cluster in clusters}
        centers = Centers(
            centers.features, [means.get(i, old) for i, old in enumerate(points)]
        )
    return centers


def describe_clusters(centers: Centers, df: DataFrame, weight: str = "1") -> DataFrame:
    """Return one `CLUSTERS_DDL` row per center, with its row count and sum of squared distances."""
    stats_df = summarize(
        centers.assign(df),
        ["cluster_id"],
        f"sum({weight})",
        f"sum({weight} * squared_distance)",
    )
    stats = {
        cluster_id: (n_rows, cost)
        for cluster_id, n_rows, cost in sorted(stats_df.collect())
    }
    total_cost = sum(cost for _, cost in stats.values())
    clusters = [
        (cluster_id, point, *stats.get(cluster_id, (0, 0.0)), total_cost)
        for cluster_id, point in enumerate(centers.points)
    ]
    return create_local_df(df.sparkSession, clusters, CLUSTERS_DDL)


def center_coordinates(
    clusters: DataFrame, features: Sequence[str], bound: float
) -> DataFrame:
    """Explode `describe_clusters` output into one row per cluster and feature.

    `anomaly` flags coordinates whose absolute value is strictly greater than `bound`.
    """
    return clusters.selectExpr(
        "*", "posexplode(center) AS (slot, coordinate)"
    ).selectExpr(
        "cluster_id",
        f"{name_at(features, 'slot')} AS feature",
        "coordinate AS center",
        f"abs(coordinate) > {literal(float(bound))} AS anomaly",
        "n_rows",
        "cost",
    )


def find_outliers(centers: Centers, df: DataFrame, radius_factor: float) -> DataFrame:
    """Return rows whose `distance` to their center exceeds `radius_factor` times the `radius`.

    A cluster's radius is the root mean square distance from its rows to its center.
    """
    assigned_df = centers.assign(df)
    radii = dict(
        summarize(assigned_df, ["cluster_id"], "sqrt(avg(squared_distance))").collect()
    )
    radii_expr = array(
        literal(radii.get(cluster_id)) for cluster_id in range(len(centers.points))
    )
    return (
        assigned_df.selectExpr(
            "*",
            "sqrt(squared_distance) AS distance",
            f"get(CAST({radii_expr} AS array<double>), cluster_id) AS radius",
        )
        .filter(f"distance > {literal(float(radius_factor))} * radius")
        .drop("squared_distance")
    )
