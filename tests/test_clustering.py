import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from crashlens.design import FEATURES
from crashlens.models import clustering
from crashlens.models.training import VECTOR_COL, TrainingSet, with_vector
from crashlens.plans import clusters
from crashlens.plans.inputs import read_model_table
from crashlens.schema import JOINED_KEY
from tests.brute_force import load_splits, update_centers, assign_clusters
from tests.comparison import assert_same_rows


def make_training_set(spark, points):
    df = spark.createDataFrame(
        [(*point, 0) for point in points], "a int, b int, label int"
    )
    return TrainingSet.of(df, ["a", "b"])


def check_local_optimum(x, centers, sizes, costs):
    cluster_ids, sq_dists = assign_clusters(x, centers)
    assert len(set(map(tuple, centers))) == len(centers)
    assert sizes == np.bincount(cluster_ids, minlength=len(centers)).tolist()
    assert costs == pytest.approx(
        np.bincount(cluster_ids, sq_dists, minlength=len(centers))
    )
    assert (
        (x - update_centers(x, centers)[cluster_ids]) ** 2
    ).sum() >= 0.98 * sq_dists.sum()
    assert sq_dists.sum() < ((x - x.mean(axis=0)) ** 2).sum()


def fixed_start_centers(x):
    centers = np.tile(x.mean(axis=0), (3, 1))
    centers[:, FEATURES.index("speed_limit")] = (30, 35, 40)
    for _ in range(20):
        centers = update_centers(x, centers)
    return centers


def test_kmeans_finds_three_well_separated_clusters(spark):
    training = make_training_set(
        spark, [(0, 0), (0, 2), (5, 20), (5, 22), (-30, 0), (-30, 2)]
    )
    centers = clustering.fit_kmeans(training, 3, seed=1234)
    assert sorted(centers.points) == [[-30, 1], [0, 1], [5, 21]]
    summary_df = clustering.describe_clusters(centers, training.patterns, "n_rows")
    assert {row[2:] for row in summary_df.collect()} == {(2, 2.0, 6.0)}
    anomalies_df = clustering.center_coordinates(
        summary_df, ["a", "b"], bound=5
    ).filter("anomaly")
    assert_same_rows(
        anomalies_df.select("feature", "center").collect(), [("a", -30.0), ("b", 21.0)]
    )


def test_center_count_is_min_of_k_and_distinct_vectors(spark):
    points = [(0, 0), (0, 1), (1, 0), (1, 1), (10**3, 0), (10**6, 0), (10**9, 0)]
    fits = clustering.fit_kmeans_for(
        make_training_set(spark, points * 2), [6, 7, 8], seed=1
    )
    assert {k: len(set(map(tuple, fit.points))) for k, fit in fits.items()} == {
        6: 6,
        7: 7,
        8: 7,
    }


def test_low_weight_outliers_do_not_get_their_own_center(spark):
    frequent = [(30, 0, 0, 10**9), (60, 0, 0, 10**9)]
    outliers = [(300, b, 0, 1) for b in range(50)]
    patterns_df = spark.createDataFrame(
        frequent + outliers, "a int, b int, label int, n bigint"
    )
    centers = clustering.fit_kmeans(
        TrainingSet.of(patterns_df, ["a", "b"], "n"), 2, seed=1234
    )
    assert sorted(a for a, _ in centers.points) == pytest.approx([30, 60])


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_its_center(spark):
    training = make_training_set(spark, [(1, 0)])
    initial_centers = clustering.Centers(["a", "b"], [[2.0, 0.0], [0.0, 0.0]])
    assert clustering.refine_centers(training, initial_centers).points == [
        [1, 0],
        [0, 0],
    ]


def test_mllib_centers_are_a_fixed_point_with_matching_cost(spark, medium_dir):
    table = read_model_table(spark, medium_dir)
    train_df = with_vector(table.rows.filter("split = 'train'"), FEATURES)
    mllib_model = KMeans(k=3, seed=1234, featuresCol=VECTOR_COL).fit(train_df)
    centers = clustering.Centers(
        FEATURES, [point.tolist() for point in mllib_model.clusterCenters()]
    )
    assert np.allclose(
        clustering.refine_centers(table.training, centers).points, centers.points
    )
    summaries = clustering.describe_clusters(
        centers, table.training.patterns, "n_rows"
    ).collect()
    assert [row.n_rows for row in summaries] == mllib_model.summary.clusterSizes
    assert summaries[0].total_cost == pytest.approx(mllib_model.summary.trainingCost)


def test_sample_clusters(spark, medium_dir):
    rows = clusters.kmeans_clusters(spark, medium_dir).collect()
    assert all(row.anomaly == (abs(row.center) > 5) for row in rows)
    rows_by_key = {(row.cluster_id, row.feature): row for row in rows}
    assert len(rows) == len(rows_by_key) == 3 * len(FEATURES)
    centers = [
        [rows_by_key[cluster_id, name].center for name in FEATURES]
        for cluster_id in range(3)
    ]
    sizes, costs = zip(
        *(rows_by_key[cluster_id, FEATURES[0]][-2:] for cluster_id in range(3))
    )
    check_local_optimum(
        load_splits(medium_dir, "model_table")[0].x, centers, list(sizes), costs
    )


def test_cost_curve(spark, medium_dir):
    train, _ = load_splits(medium_dir, "full_model_table")
    rows = sorted(clusters.kmeans_cost_curve(spark, medium_dir).collect())
    assert [row[:2] for row in rows] == [(k, i) for k in range(2, 9) for i in range(k)]
    for k in range(2, 9):
        _, _, centers, sizes, costs, total_costs = zip(
            *(row for row in rows if row.k == k)
        )
        check_local_optimum(train.x, centers, list(sizes), costs)
        assert total_costs == pytest.approx([sum(costs)] * k)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_fixed_start_jobs_match_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train, test = load_splits(data_dir, "full_model_table")
    centers = fixed_start_centers(train.x)

    sizes = np.bincount(assign_clusters(train.x, centers)[0], minlength=3)
    expected_coordinates = [
        (cluster_id, name, value, abs(value) > 5, sizes[cluster_id])
        for cluster_id, center in enumerate(centers)
        for name, value in zip(FEATURES, center)
    ]
    assert_same_rows(
        clusters.kmeans_fixed_start(spark, data_dir).collect(), expected_coordinates
    )

    expected_costs = []
    for name, split in (("train", train), ("test", test)):
        cluster_ids, distance = assign_clusters(split.x, centers)
        for i in np.unique(cluster_ids):
            is_fatal = split.y[cluster_ids == i] == 0
            cost = distance[cluster_ids == i].sum()
            expected_costs.append(
                (
                    name,
                    i,
                    len(is_fatal),
                    is_fatal.sum(),
                    is_fatal.mean(),
                    cost,
                    distance.sum(),
                )
            )
    assert_same_rows(clusters.cluster_cost(spark, data_dir).collect(), expected_costs)

    cluster_ids, sq_dists = assign_clusters(np.vstack([train.x, test.x]), centers)
    rms_radius = {
        i: np.sqrt(sq_dists[cluster_ids == i].mean()) for i in np.unique(cluster_ids)
    }
    expected_outliers = [
        (*(row[name] for name in (*JOINED_KEY, "features")), i, distance, rms_radius[i])
        for row, i, distance in zip(
            train.rows + test.rows, cluster_ids, np.sqrt(sq_dists)
        )
        if distance > 5 * rms_radius[i]
    ]
    assert expected_outliers
    assert_same_rows(
        clusters.cluster_outliers(spark, data_dir).collect(), expected_outliers
    )
