"""Customer segmentation: principal components, k-means profiles,
supervised assignment of new customers and density-based clusters."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.density import density_clusters
from tallyframe.plans.customers import NUMERIC_ATTRIBUTES, current_holders, impute_scale_of
from tallyframe.plans.modeling import SEED, save_model
from tallyframe.session import cut_lineage
from tallyframe.sources.sinks import publish

Z_COLUMNS = [f"{c}_z" for c in NUMERIC_ATTRIBUTES]
N_COMPONENTS = 3


def principal_components(z: DataFrame, columns: list[str] = Z_COLUMNS):
    """Eigenvectors (rows) and eigenvalues of the sample covariance, largest
    first, each vector signed so that its largest-magnitude loading is
    positive. The covariance is one distributed aggregate of d * (d + 1) / 2
    numbers; only that small matrix is decomposed on the driver."""
    d = len(columns)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = z.agg(*[F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        v = row[f"c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order].T
    for k in range(d):
        if vectors[k][np.argmax(np.abs(vectors[k]))] < 0:
            vectors[k] = -vectors[k]
    return vectors, values


def pca_project_of(z: DataFrame, k: int = N_COMPONENTS, columns: list[str] = Z_COLUMNS) -> DataFrame:
    vectors, values = principal_components(z, columns)
    total = float(values.sum()) or 1.0
    pcs = []
    for n in range(k):
        expr = F.lit(0.0)
        for w, c in zip(vectors[n], columns):
            expr = expr + F.lit(float(w)) * F.col(c)
        pcs.append(expr.alias(f"pc{n + 1}"))
    shares = [F.lit(float(values[n]) / total).alias(f"explained{n + 1}") for n in range(k)]
    return z.select("customer_id", *pcs, *shares)


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers projected on the top three principal components of their z-scores."""
    return pca_project_of(impute_scale_of(current_holders(spark, base_dir)))


N_SEGMENTS = 4


def fit_kmeans(z: DataFrame, k: int = N_SEGMENTS, columns: list[str] = Z_COLUMNS):
    assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(z)
    model = KMeans(k=k, seed=SEED, maxIter=50, tol=1e-4, featuresCol="features",
                   predictionCol="segment_id").fit(assembled)
    return model, assembled


def kmeans_segments_of(z: DataFrame, k: int = N_SEGMENTS, columns: list[str] = Z_COLUMNS):
    """Segment of each customer (nearest final centre, ties to the lower id)
    and the distance to it; also returns the centre table."""
    model, assembled = fit_kmeans(z, k, columns)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    out = model.transform(assembled)
    dist = F.lit(None).cast("double")
    for idx, centre in enumerate(centres):
        sq = F.lit(0.0)
        for c, v in zip(columns, centre):
            sq = sq + (F.col(c) - F.lit(v)) ** 2
        dist = F.when(F.col("segment_id") == idx, F.sqrt(sq)).otherwise(dist)
    spark = z.sparkSession
    centre_table = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centres)],
        "segment_id int, " + ", ".join(f"{c} double" for c in columns))
    return out.select("customer_id", F.col("segment_id").cast("int"), dist.alias("distance")), centre_table


def kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four behavioural segments from the standardised attributes; saves the centres."""
    segments, centres = kmeans_segments_of(impute_scale_of(current_holders(spark, base_dir)))
    publish(centres, "segment_centres")
    return segments


NEW_CUSTOMERS_FROM = dt.date(2020, 1, 1)


def assign_segments_of(holders: DataFrame, z: DataFrame, segments: DataFrame,
                       cutoff: dt.date = NEW_CUSTOMERS_FROM, columns: list[str] = Z_COLUMNS) -> DataFrame:
    """Multinomial logistic model from z-scores to segment, trained on
    customers opened before ``cutoff``, applied to the newer ones."""
    opened = holders.select("customer_id", "opened_date")
    rows = z.join(opened, "customer_id").join(segments.select("customer_id", "segment_id"), "customer_id")
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    train = assembler.transform(rows.where(F.col("opened_date") < F.lit(cutoff)))
    new = assembler.transform(rows.where(F.col("opened_date") >= F.lit(cutoff)))
    model = LogisticRegression(featuresCol="features", labelCol="segment_id", family="multinomial",
                               maxIter=100, regParam=0.0).fit(train.withColumn(
                                   "segment_id", F.col("segment_id").cast("double")))
    scored = model.transform(new)
    return scored.select("customer_id", F.col("prediction").cast("int").alias("predicted_segment"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


def assign_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment predicted for customers opened from 2020 on."""
    holders = current_holders(spark, base_dir)
    z = cut_lineage(impute_scale_of(holders))
    segments, _ = kmeans_segments_of(z)
    return assign_segments_of(holders, z, segments)


DBSCAN_EPS = 0.3
DBSCAN_MIN_PTS = 10


def dbscan_of(points: DataFrame, eps: float = DBSCAN_EPS, min_pts: int = DBSCAN_MIN_PTS,
              cols: tuple[str, ...] = ("pc1", "pc2", "pc3")) -> DataFrame:
    """Exact DBSCAN per customer (see :func:`density_clusters`): cluster id is
    the lowest core customer_id of the cluster, a border point takes the
    lowest cluster among its core neighbours, noise gets null."""
    return density_clusters(points, "customer_id", cols, eps, min_pts)


def dbscan_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density clusters and noise on the first three principal components."""
    pcs = cut_lineage(pca_project_of(impute_scale_of(current_holders(spark, base_dir))))
    return dbscan_of(pcs)
