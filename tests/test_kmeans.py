"""Seeded k-means against a brute-force NumPy Lloyd loop, and the hand-worked five-point case."""

import math
import os

import numpy as np
import pytest

from blotter.operators.kmeans import cluster_summary, kmeans_assign, kmeans_fit, load_clustering, seed_centers
from blotter.plans.clustering import community_clusters, named_vectors
from blotter.sources.tables import read_table
from tests.conftest import data_root


def lloyd(points: np.ndarray, centers: np.ndarray, max_iter=50, tol=0.001):
    rounds = 0
    for rounds in range(1, max_iter + 1):
        sq = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        labels = sq.argmin(axis=1)  # argmin takes the lowest index on ties
        moved = centers.copy()
        for c in range(len(centers)):
            members = points[labels == c]
            if len(members):
                moved[c] = members.sum(axis=0) / len(members)
        shift = max(math.dist(a, b) for a, b in zip(centers, moved))
        centers = moved
        if shift <= tol:
            break
    return centers, rounds


def test_five_points(spark):
    rows = [("Community 1", [1.0, 1.0, 1.0]), ("Community 2", [0.0, 0.0, 0.0]), ("Community 3", [3.0, 3.0, 3.0]),
            ("Community 4", [20.0, 20.0, 20.0]), ("Community 5", [22.0, 22.0, 22.0])]
    vectors = spark.createDataFrame(rows, "name string, features array<double>")
    model = kmeans_fit(vectors)
    assert model.rounds == 2
    assert [c[0] for c in model.centers] == [0.5, 2.0, 3.0, 4.0, 21.0]
    summary = {r["cluster"]: (r["n"], r["center"][0], r["radius"][0]) for r in cluster_summary(vectors, model).collect()}
    assert summary == {0: (2, 0.5, 0.5), 1: (0, 2.0, 0.0), 2: (1, 3.0, 0.0), 3: (0, 4.0, 0.0), 4: (2, 21.0, 1.0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_brute_force(spark, which):
    crimes = read_table(spark, f"{data_root()}/{which}", "crimes")
    vectors = named_vectors(crimes)
    local = vectors.collect()
    points = np.array([r["features"] for r in local])
    expected_centers, expected_rounds = lloyd(points, np.array(seed_centers(5, 3)))
    model = kmeans_fit(vectors)
    assert model.rounds == expected_rounds
    assert np.allclose(np.array(model.centers), expected_centers, rtol=0, atol=1e-9)
    assigned = {r["name"]: (r["cluster"], r["distance"]) for r in kmeans_assign(vectors, model.centers).collect()}
    for row, p in zip(local, points):
        sq = ((expected_centers - p) ** 2).sum(axis=1)
        cluster, distance = assigned[row["name"]]
        assert cluster == int(sq.argmin()) and abs(distance - math.sqrt(sq.min())) < 1e-9


def test_ties_go_to_lowest_cluster(spark):
    vectors = spark.createDataFrame([("a", [1.5, 1.5])], "name string, features array<double>")
    assert kmeans_assign(vectors, seed_centers(2, 2)).first()["cluster"] == 0


def test_community_clusters_writes_and_replaces(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    first = sorted(tuple(r) for r in community_clusters(spark, crimes, scratch).collect())
    second = sorted(tuple(r) for r in community_clusters(spark, crimes, scratch).collect())
    assert first == second
    vectors, model, assignments = load_clustering(spark, scratch)
    assert vectors.count() == len(first) and len(model.centers) == 5 and assignments.count() == len(first)
    # Both runs stay on disk; the pointer names the second.
    assert len([n for n in os.listdir(scratch) if n.startswith("run-")]) == 2


def test_feature_matrix_csv_to_clusters(spark, scratch):
    from blotter.operators.kmeans import named_vectors as vectors_from_columns
    from blotter.sources.text import read_feature_matrix
    # Made-up matrix: community 2 has an empty and an unparsable cell.
    os.makedirs(f"{scratch}/m")
    with open(f"{scratch}/m/matrix.csv", "w") as f:
        f.write("community,arson,assault,homicide\n1,1,1,1\n2,,x,0\n3,3,3,3\n4,20,20,20\n5,22,22,22\n")
    matrix = read_feature_matrix(spark, f"{scratch}/m")
    got = {r["label"]: r["features"] for r in matrix.collect()}
    assert got["2"] == [0.0, 0.0, 0.0]
    vectors = matrix.withColumnRenamed("label", "community").select(
        "community", *[matrix["features"][j].alias(f"f{j}") for j in range(3)])
    model = kmeans_fit(vectors_from_columns(vectors, "community", ["f0", "f1", "f2"], "Community "))
    assert model.rounds == 2 and [c[0] for c in model.centers] == [0.5, 2.0, 3.0, 4.0, 21.0]


def test_matches_mllib_from_the_same_seeds(spark, sf01):
    from pyspark.mllib.clustering import KMeans, KMeansModel as MLlibModel
    crimes = read_table(spark, sf01, "crimes")
    vectors = named_vectors(crimes)
    points = spark.sparkContext.parallelize([list(r["features"]) for r in vectors.collect()], 4)
    reference = KMeans.train(points, 5, maxIterations=50, initialModel=MLlibModel(seed_centers(5, 3)),
                             epsilon=0.001)
    model = kmeans_fit(vectors)
    assert np.allclose(np.array(model.centers), np.array(reference.clusterCenters), atol=1e-9)
