"""Unsupervised jobs that cluster casualties by their circumstances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.population import Population
from crashlens.design import FEATURES, STANDARD
from crashlens.functions.statistics import total
from crashlens.models import clustering
from crashlens.models.training import TrainingSet
from crashlens.operators.frames import summarize, union_all
from crashlens.plans.inputs import (
    PACKED_FEATURES,
    read_model_table,
    read_patterns,
    read_split,
)
from crashlens.reporting import log_summary
from crashlens.schema import JOINED_KEY
from crashlens.session import map_concurrently

INITIAL_SPEED_LIMITS = (30, 35, 40)
OUTLIER_RADII = 5


def _fit_from_fixed_start(training: TrainingSet) -> clustering.Centers:
    initial_centers = clustering.init_centers_along_feature(
        training, "speed_limit", INITIAL_SPEED_LIMITS
    )
    return clustering.refine_centers(training, initial_centers)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=3) on the balanced training set and flag center coordinates beyond 5."""
    training = read_model_table(spark, data_dir).training
    centers = clustering.fit_kmeans(training, STANDARD.clusters, STANDARD.cluster_seed)
    clusters = clustering.describe_clusters(centers, training.patterns, "n_rows")
    log_summary("Within-cluster sum of squared errors", clusters.drop("center"))
    return clustering.center_coordinates(clusters, FEATURES, STANDARD.anomaly_bound)


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on all training rows, using fixed initial centers for reproducibility.

    The three centers start at the mean vector, with its speed limit replaced by each of the
    `INITIAL_SPEED_LIMITS`. The features are unscaled, so speed limit dominates cluster assignment.
    """
    training = read_patterns(spark, data_dir).training()
    centers = _fit_from_fixed_start(training)
    clusters = clustering.describe_clusters(centers, training.patterns, "n_rows")
    return clustering.center_coordinates(
        clusters, FEATURES, STANDARD.anomaly_bound
    ).drop("cost")


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's cost and fatal share on the train and test splits.

    Uses the same centers as `kmeans_fixed_start`. `cost` is the sum of squared distances to the
    center, and `split_cost` is the total cost of all clusters in a split.
    """
    population = read_patterns(spark, data_dir)
    assigned = _fit_from_fixed_start(population.training()).assign(population.rows)
    fatal_rows = total("n_rows", "label = 0")
    return summarize(
        assigned,
        ["split", "cluster_id"],
        "sum(n_rows) AS n_rows",
        f"{fatal_rows} AS fatal_rows",
        f"{fatal_rows} / sum(n_rows) AS fatal_share",
        "sum(n_rows * squared_distance) AS cost",
    ).selectExpr("*", "sum(cost) OVER (PARTITION BY split) AS split_cost")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find casualty records more than five cluster radii from their cluster center."""
    population = Population.by_casualty(read_split(spark, data_dir))
    centers = _fit_from_fixed_start(population.training())
    outliers = clustering.find_outliers(centers, population.rows, OUTLIER_RADII)
    return outliers.selectExpr(
        *JOINED_KEY, PACKED_FEATURES, "cluster_id", "distance", "radius"
    )


def kmeans_cost_curve(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Compare k-means costs on all training rows for each k (default 2 to 8) to validate k=3."""
    training = read_patterns(spark, data_dir).training()
    centers_by_k = clustering.fit_kmeans_for(training, ks, STANDARD.cluster_seed)

    def describe_fit(k: int) -> DataFrame:
        clusters = clustering.describe_clusters(
            centers_by_k[k], training.patterns, "n_rows"
        )
        return clusters.selectExpr(f"{k} AS k", "*")

    return union_all(*map_concurrently(spark, describe_fit, ks))
