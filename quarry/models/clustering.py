"""k-means with MLlib, and cluster quality as tables: centres, silhouette,
cost against given centres, and the cost curve over k.

Distances to a handful of centres are plain column arithmetic, so scoring
any table against centres stays inside generated JVM code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.models.features import cached


def kmeans_assign(
    df: DataFrame,
    k: int,
    features: str = "features",
    seed: int = 1,
    max_iter: int = 20,
    prediction: str = "cluster",
) -> tuple[KMeansModel, DataFrame]:
    """Fit Euclidean k-means and label every row (its columns carried).

    The fit makes one pass per iteration, so it reads a cached copy of the
    different feature vectors, weighted by how many rows have them, kept only
    while the fit runs; the labels are then computed from ``df`` itself in one
    more pass.
    """
    with cached(df.groupBy(features).agg(F.count("*").cast("double").alias("weight"))) as fit_rows:
        km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol=prediction, weightCol="weight")
        model = km.fit(fit_rows)
    return model, model.transform(df)


def squared_distance(cols: Sequence[str], center: Sequence[float]) -> Column:
    """Squared Euclidean distance from the row's ``cols`` to one centre."""
    terms = [(F.col(c).cast("double") - F.lit(float(v))) ** 2 for c, v in zip(cols, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_distance(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Squared distance to the nearest of ``centers``."""
    return F.least(*[squared_distance(cols, c) for c in centers]) if len(centers) > 1 else squared_distance(cols, centers[0])


def assigned_distance(cols: Sequence[str], centers: Sequence[Sequence[float]], cluster: str = "cluster") -> Column:
    """Squared distance to the row's own centre, chosen by its cluster id."""
    return F.element_at(F.array(*[squared_distance(cols, c) for c in centers]), F.col(cluster) + 1)


def kmeans_centers(spark, centers: Sequence[Sequence[float]], names: Sequence[str]) -> DataFrame:
    """Rows of ``(cluster, feature, value)``."""
    rows = [(i, n, float(v)) for i, c in enumerate(centers) for n, v in zip(names, c)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def cluster_profile(
    df: DataFrame,
    cols: Sequence[str],
    centers: Sequence[Sequence[float]],
    cluster: str = "cluster",
) -> DataFrame:
    """Within- and between-cluster structure, one row per centre.

    ``size``, the mean and sample standard deviation of each feature
    (``mean_<col>``, ``stddev_<col>``), ``within_ss`` (the sum of squared
    distances to the row's own centre) and ``nearest_center_distance`` (the
    Euclidean distance from the centre to the nearest other centre; NULL
    with one centre). A centre with no rows has size 0 and within_ss 0.

    One aggregate pass, combined map-side, so a cluster holding most rows
    costs no more than any other; the centre distances come from the k
    centres alone.
    """
    spark = df.sparkSession
    per = df.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"stddev_{c}") for c in cols],
        F.sum(assigned_distance(cols, centers, cluster)).alias("within_ss"),
    )
    rows = []
    for i, ci in enumerate(centers):
        others = [math.dist(ci, cj) for j, cj in enumerate(centers) if j != i]
        rows.append((i, min(others) if others else None))
    # k rows, one per centre.
    separation = spark.createDataFrame(rows, f"`{cluster}` int, nearest_center_distance double")
    return separation.join(per, cluster, "left").select(
        cluster,
        F.coalesce(F.col("size"), F.lit(0)).alias("size"),
        *[f"mean_{c}" for c in cols],
        *[f"stddev_{c}" for c in cols],
        F.coalesce(F.col("within_ss"), F.lit(0.0)).alias("within_ss"),
        "nearest_center_distance",
    )


def cluster_silhouette(df: DataFrame, features: str = "features", prediction: str = "cluster") -> DataFrame:
    """Mean silhouette under squared Euclidean distance, one row.

    MLlib's evaluator uses per-cluster sums, so it runs in O(n·k), never
    comparing all pairs of points.
    """
    value = ClusteringEvaluator(
        featuresCol=features, predictionCol=prediction, distanceMeasure="squaredEuclidean"
    ).evaluate(df)
    return df.sparkSession.createDataFrame([(float(value),)], "silhouette double")


def cluster_cost(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Rows and the sum of squared distances to the nearest centre."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(nearest_distance(cols, centers)).alias("cost"))


def kmeans_elbow(
    fit_rows: DataFrame,
    score_rows: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int] = tuple(range(2, 20)),
    features: str = "features",
    seed: int = 1,
    max_iter: int = 20,
    parallelism: int = 4,
) -> DataFrame:
    """Cost on ``score_rows`` of a k-means fitted on ``fit_rows``, per k.

    The fits share a cached table of the sample's different vectors and their
    counts, in a layout that the rows alone decide, so the same rows give the
    same costs. They run ``parallelism`` at a time; all costs are then computed
    in a single pass over the score rows.
    """

    def fit(k: int) -> list[list[float]]:
        km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, weightCol="weight")
        return [list(map(float, c)) for c in km.fit(vectors).clusterCenters()]

    with cached(fit_rows.groupBy(features).agg(F.count("*").cast("double").alias("weight"))) as vectors:
        n_fit = int(vectors.agg(F.sum("weight")).first()[0] or 0)
        # The fits are independent: submitting them from a few threads lets
        # Spark run their small jobs side by side instead of one at a time.
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            centers = dict(zip(ks, pool.map(fit, ks)))
    one = score_rows.agg(
        F.count(F.lit(1)).alias("n_score"),
        *[F.sum(nearest_distance(cols, centers[k])).alias(f"cost_{k}") for k in ks],
    )
    pairs = [F.struct(F.lit(k).alias("k"), F.col(f"cost_{k}").alias("cost")) for k in ks]
    return one.select(
        F.explode(F.array(*pairs)).alias("p"), "n_score"
    ).select(F.col("p.k").alias("k"), F.lit(n_fit).cast("long").alias("n_fit"), "n_score", F.col("p.cost").alias("cost"))
