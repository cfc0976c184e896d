"""Community profiles of violent incident types, and their seeded k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregate import pivot_counts
from blotter.operators.kmeans import (KMeansModel, centers_frame, cluster_summary, kmeans_assign,
                                      kmeans_fit, load_centers, load_clustering, save_centers,
                                      save_clustering, seed_centers)
from blotter.operators.kmeans import named_vectors as vectors_from_columns
from blotter.plans.crimes import VIOLENT_TYPES, violent_crimes_by_community
from blotter.session import work_dir
from blotter.sinks.files import write_excel_csv

VECTOR_PREFIX = "Community "
FEATURE_NAMES = [t.lower().replace(" ", "_") for t in VIOLENT_TYPES]


def named_vectors(crimes: DataFrame, types: list[str] = VIOLENT_TYPES, prefix: str = VECTOR_PREFIX) -> DataFrame:
    """One vector per non-null community text: counts of each type (0 if none), as doubles.

    A single grouped pass with one conditional count per type.
    """
    names = [t.lower().replace(" ", "_") for t in types]
    counts = (crimes.filter(F.col("community").isNotNull()).groupBy("community")
              .agg(*[F.count(F.when(F.col("primary_type") == t, 1)).alias(n) for t, n in zip(types, names)]))
    return vectors_from_columns(counts, "community", names, prefix)


NAMED_VECTORS_SQL = """
SELECT 'Community ' || community AS name,
       [CAST(count(*) FILTER (WHERE primary_type = 'ARSON') AS DOUBLE),
        CAST(count(*) FILTER (WHERE primary_type = 'CRIM SEXUAL ASSAULT') AS DOUBLE),
        CAST(count(*) FILTER (WHERE primary_type = 'HOMICIDE') AS DOUBLE)] AS features
FROM crimes WHERE community IS NOT NULL GROUP BY community
"""


def feature_matrix(crimes: DataFrame, types: list[str] = VIOLENT_TYPES) -> DataFrame:
    """Wide matrix: one row per community with at least one violent incident, a count column per type."""
    long = violent_crimes_by_community(crimes.filter(F.col("community").isNotNull()), types)
    names = [t.lower().replace(" ", "_") for t in types]
    return pivot_counts(long, "community", "primary_type", sorted(types),
                        names=[names[types.index(t)] for t in sorted(types)])


EXPORT_FEATURE_MATRIX_SQL = """
SELECT community,
       count(*) FILTER (WHERE primary_type = 'ARSON') AS arson,
       count(*) FILTER (WHERE primary_type = 'CRIM SEXUAL ASSAULT') AS crim_sexual_assault,
       count(*) FILTER (WHERE primary_type = 'HOMICIDE') AS homicide
FROM crimes WHERE community IS NOT NULL AND primary_type IN ('ARSON', 'CRIM SEXUAL ASSAULT', 'HOMICIDE')
GROUP BY community
"""


def export_feature_matrix(spark: SparkSession, crimes: DataFrame, out_path: str) -> DataFrame:
    """Write the matrix as CSV with a header line, label column first; return its rows."""
    work_dir(spark)
    matrix = feature_matrix(crimes).checkpoint()
    write_excel_csv(matrix, out_path, header=True)
    return matrix


def fit_communities(crimes: DataFrame, k: int = 5, max_iter: int = 50,
                    tol: float = 0.001) -> tuple[DataFrame, KMeansModel]:
    """The community vectors, stored so that the incidents are scanned once, and their fitted model."""
    work_dir(crimes.sparkSession)
    vectors = named_vectors(crimes).checkpoint()
    seeds = seed_centers(k, len(VIOLENT_TYPES))
    return vectors, kmeans_fit(vectors, k=k, max_iter=max_iter, tol=tol, centers=seeds)


def kmeans_fit_communities(spark: SparkSession, crimes: DataFrame, centers_path: str, k: int = 5) -> DataFrame:
    """Fit seeded k-means on the community vectors; save the centres; return them with the round count."""
    _, model = fit_communities(crimes, k=k)
    save_centers(spark, model, centers_path)
    return centers_frame(spark, load_centers(spark, centers_path))


def kmeans_assign_seeds(crimes: DataFrame, k: int = 5) -> DataFrame:
    """Nearest of the ``k`` seed centres for every community vector."""
    vectors = named_vectors(crimes)
    return kmeans_assign(vectors, seed_centers(k, len(VIOLENT_TYPES)))


def community_cluster_summary(crimes: DataFrame, k: int = 5) -> DataFrame:
    """Size, centre and radius of each final cluster."""
    vectors, model = fit_communities(crimes, k=k)
    return cluster_summary(vectors, model)


def community_clusters(spark: SparkSession, crimes: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Cluster communities; write vectors, centres and assignments, replacing the last run's.

    Returns each community's cluster and distance to its centre, as written.
    """
    work_dir(spark)
    vectors = named_vectors(crimes).checkpoint(eager=True)
    model = kmeans_fit(vectors, k=k, centers=seed_centers(k, len(VIOLENT_TYPES)))
    save_clustering(vectors, model, kmeans_assign(vectors, model.centers), out_dir)
    return load_clustering(spark, out_dir)[2]


def _seed_distance_sql(seed: int) -> str:
    terms = [f"(features[{j}] - {float(seed)}) * (features[{j}] - {float(seed)})" for j in (1, 2, 3)]
    return "(" + " + ".join(terms) + ")"


KMEANS_ASSIGN_SQL = f"""
SELECT name, best.cluster AS cluster, sqrt(best.sq) AS distance FROM (
  SELECT name, list_min([{", ".join(f"{{'sq': {_seed_distance_sql(i + 1)}, 'cluster': {i}}}" for i in range(5))}]) AS best
  FROM ({NAMED_VECTORS_SQL}))
"""
