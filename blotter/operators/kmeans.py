"""Seeded Euclidean k-means (Lloyd's algorithm) on DataFrames.

Spark ML's ``KMeans`` takes no initial centres, so it cannot start from fixed
seeds.  This loop keeps the points distributed.  Each round assigns every
point to its nearest centre with one SQL arithmetic expression (the centres
travel as literals inside the plan) and then runs one global aggregate of
per-cluster counts and coordinate sums: a partial row per task, one final
row, no keyed shuffle.  Only ``k`` sums per coordinate reach the driver per
round, whatever the number of points.  The points are checkpointed to the
shared folder once before the loop, so every round starts from stored data
rather than re-running the plan that built them, and an executor lost
mid-loop costs one round's tasks.

Rules: ties go to the lowest cluster id, an empty cluster keeps its centre,
and the loop stops after the first round in which no centre moves more than
``tol`` (or after ``max_iter`` rounds).  Features are not scaled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.text import double_or_zero
from blotter.session import work_dir
from blotter.sinks.runs import current_run, mark_current, new_run


@dataclass
class KMeansModel:
    centers: list[list[float]]
    rounds: int


def named_vectors(df: DataFrame, label: str, features: list[str], prefix: str = "") -> DataFrame:
    """One unscaled ``(name, features)`` vector per row: ``prefix`` plus the label, and the
    feature columns read as doubles (anything unparsable is 0)."""
    return df.select(F.concat(F.lit(prefix), F.col(label).cast("string")).alias("name"),
                     F.array(*[double_or_zero(F.col(c)) for c in features]).alias("features"))


def seed_centers(k: int, dim: int) -> list[list[float]]:
    """Centre ``i`` has every coordinate equal to ``i + 1``."""
    return [[float(i + 1)] * dim for i in range(k)]


def _double(x: float) -> str:
    return f"({float(x)!r}D)"


def _squared_distance_sql(features: str, center: list[float]) -> str:
    """Sum over coordinates of the squared difference, as one SQL expression.

    Coordinates past the end of a vector read as null, so a vector of the
    wrong width gets a null distance instead of an error.
    """
    terms = [f"(get(`{features}`, {j}) - {_double(x)}) * (get(`{features}`, {j}) - {_double(x)})"
             for j, x in enumerate(center)]
    return " + ".join(terms)


def nearest_center(features: str, centers: list[list[float]]) -> Column:
    """Struct ``(sq, cluster)`` of the nearest centre; ties go to the lowest cluster.

    The expression is written as SQL text with the centres as literals, so
    Spark parses it once and it compiles to plain arithmetic.
    """
    candidates = ", ".join(f"named_struct('sq', {_squared_distance_sql(features, c)}, 'cluster', {i})"
                           for i, c in enumerate(centers))
    return F.expr(f"array_min(array({candidates}))")


def kmeans_assign(vectors: DataFrame, centers: list[list[float]]) -> DataFrame:
    """``(name, cluster, distance)`` for every vector; no point is dropped as an outlier."""
    best = nearest_center("features", centers)
    return vectors.select("name", best["cluster"].alias("cluster"), F.sqrt(best["sq"]).alias("distance"))


def _dimension(vectors: DataFrame) -> int:
    row = vectors.select(F.max(F.size("features"))).first()
    return int(row[0]) if row and row[0] is not None and row[0] > 0 else 0


def kmeans_fit(vectors: DataFrame, k: int = 5, max_iter: int = 50, tol: float = 0.001,
               centers: list[list[float]] | None = None) -> KMeansModel:
    """Run Lloyd's rounds from ``centers`` (default: :func:`seed_centers`)."""
    spark = vectors.sparkSession
    work_dir(spark)
    points = vectors.select("features").checkpoint(eager=True)
    dim = len(centers[0]) if centers else _dimension(points)
    current = [list(map(float, c)) for c in centers] if centers else seed_centers(k, dim)
    rounds = 0
    for rounds in range(1, max_iter + 1):
        cluster = nearest_center("features", current)["cluster"]
        assigned = points.select(cluster.alias("cluster"), "features")
        # One global aggregate of per-cluster counts and coordinate sums: each
        # task emits a single row of k * (dim + 1) numbers, so the round needs
        # no keyed shuffle and only one row reaches the driver.
        sums = []
        for c in range(len(current)):
            sums.append(F.expr(f"count(CASE WHEN cluster = {c} THEN 1 END)").alias(f"n{c}"))
            sums.extend(F.expr(f"sum(CASE WHEN cluster = {c} THEN get(features, {j}) END)").alias(f"s{c}_{j}")
                        for j in range(dim))
        row = assigned.agg(*sums).first()
        moved = [[row[f"s{c}_{j}"] / row[f"n{c}"] for j in range(dim)] if row[f"n{c}"] else list(center)
                 for c, center in enumerate(current)]
        shift = max(math.dist(a, b) for a, b in zip(current, moved))
        current = moved
        if shift <= tol:
            break
    return KMeansModel(current, rounds)


def centers_frame(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """The model as ``(cluster, center, rounds)`` rows (``k`` rows)."""
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("center", T.ArrayType(T.DoubleType())),
                           T.StructField("rounds", T.IntegerType())])
    return spark.createDataFrame([(i, c, model.rounds) for i, c in enumerate(model.centers)], schema)


def cluster_summary(vectors: DataFrame, model: KMeansModel) -> DataFrame:
    """Per cluster: members, final centre and per-coordinate population standard deviation.

    An empty cluster has ``n = 0``, its centre as left by the fit and zero radius.
    """
    spark = vectors.sparkSession
    dim = len(model.centers[0])
    best = nearest_center("features", model.centers)
    stats = (vectors.select(best["cluster"].alias("cluster"), "features").groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.array(*[F.stddev_pop(F.get(F.col("features"), j)) for j in range(dim)]).alias("radius")))
    zeros = F.array(*[F.lit(0.0)] * dim)
    return (centers_frame(spark, model).join(stats, "cluster", "left")
            .select("cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "center",
                    F.coalesce("radius", zeros).alias("radius")))


def save_clustering(vectors: DataFrame, model: KMeansModel, assignments: DataFrame, path: str) -> str:
    """Store vectors, centres and assignments as the current run under ``path``.

    A new run folder is written and then made current (``blotter.sinks.runs``),
    replacing the previous run's outputs for every reader without deleting
    them.  Returns the run folder.
    """
    spark = vectors.sparkSession
    run_path = new_run(path)
    vectors.write.mode("errorifexists").parquet(f"{run_path}/vectors")
    centers_frame(spark, model).write.mode("errorifexists").parquet(f"{run_path}/centers")
    assignments.write.mode("errorifexists").parquet(f"{run_path}/assignments")
    mark_current(spark, path, run_path)
    return run_path


def load_clustering(spark: SparkSession, path: str) -> tuple[DataFrame, KMeansModel, DataFrame]:
    """Read back the current vectors, model and assignments saved under ``path``."""
    run_path = current_run(spark, path)
    if run_path is None:
        raise FileNotFoundError(f"no clustering saved under {path}")
    return (spark.read.parquet(f"{run_path}/vectors"), load_centers(spark, f"{run_path}/centers"),
            spark.read.parquet(f"{run_path}/assignments"))


def save_centers(spark: SparkSession, model: KMeansModel, path: str) -> str:
    """Store the model's centres as the current run under ``path``; returns the run folder."""
    run_path = new_run(path)
    centers_frame(spark, model).write.mode("errorifexists").parquet(run_path)
    mark_current(spark, path, run_path)
    return run_path


def load_centers(spark: SparkSession, path: str) -> KMeansModel:
    """Read back centres (``k`` rows) from a centres folder or a folder of saved runs."""
    current = current_run(spark, path)
    rows = spark.read.parquet(current or path).orderBy("cluster").collect()
    return KMeansModel([list(r["center"]) for r in rows], rows[0]["rounds"] if rows else 0)
