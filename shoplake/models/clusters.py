"""Segment buyers into tiers with k-means on recency, frequency and spend."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shoplake.features.rfm import MEASURES
from shoplake.functions.expressions import derive_columns, to_aliased_columns, summarize
from shoplake.operators.frames import create_literal_df
from shoplake.sources.scratch import materialize

FEATURE_COLUMNS = ("r_z", "f_z", "m_z")

# Clustering has converged when at most this fraction of buyers is closer to another centroid.
_MAX_STRAY_SHARE = 0.02
_MAX_STEPS = 100

# Floating-point error can give a constant column a small nonzero standard deviation.
_EPSILON = 1e-9


def cluster_buyers(rfm_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each buyer a tier, numbered from 1 by ascending spend, and a distance to its centroid.

    There are fewer than ``num_clusters`` tiers only if there are fewer distinct feature vectors.
    Raises RuntimeError if clustering does not converge.
    """
    points = _standardize(materialize(rfm_df))
    distinct_points = materialize(
        summarize(points, *FEATURE_COLUMNS, weight="double(count(*))")
    )
    effective_k = distinct_points.limit(num_clusters).count()
    if effective_k < 2:
        return derive_columns(points, cluster_no="1", distance="0D")

    assignment, cluster_means = _fit_kmeans(distinct_points, effective_k)
    means_by_spend = sorted(cluster_means, key=lambda mean: mean.m_z)
    tiers = create_literal_df(
        points.sparkSession,
        [(cluster_no, *mean) for cluster_no, mean in enumerate(means_by_spend, 1)],
        "cluster_no int, prediction int, r_mean double, f_mean double, m_mean double",
    )
    assigned_df = derive_columns(points, prediction=assignment).join(
        tiers, "prediction", "left"
    )
    distance = (
        "sqrt(pow(r_z - r_mean, 2) + pow(f_z - f_mean, 2) + pow(m_z - m_mean, 2))"
    )
    return assigned_df.select(
        *points.columns, "cluster_no", *to_aliased_columns(distance=distance)
    )


def _standardize(rfm_df: DataFrame) -> DataFrame:
    """Return z-scores of the log-transformed measures. Negative inputs are clipped to 0."""
    log_columns = [log1p(greatest(name, lit(0))) for name in MEASURES]
    moments = rfm_df.agg(
        *(array(avg(column), stddev_pop(column)) for column in log_columns)
    ).first()
    z_scores = {
        name: (column - mean) / stddev if stddev and stddev > _EPSILON else lit(0.0)
        for name, column, (mean, stddev) in zip(
            FEATURE_COLUMNS, log_columns, moments, strict=True
        )
    }
    return rfm_df.select("customer_id", *to_aliased_columns(**z_scores))


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and index (``no``)."""
    candidates = []
    for i, centroid in enumerate(centroids):
        squared_distance = " + ".join(
            f"pow({name} - {float(coord)!r}D, 2)"
            for name, coord in zip(FEATURE_COLUMNS, centroid)
        )
        candidates.append(f"named_struct('gap', {squared_distance}, 'no', {i})")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _fit_kmeans(
    weighted_points: DataFrame, num_clusters: int
) -> tuple[Column, list[Row]]:
    """Fit k-means and return the cluster assignment column, plus each cluster's index and mean.

    Spark's k-means can stop early or leave a cluster empty, so Lloyd iterations continue until
    convergence, and an empty cluster is reseeded at the point farthest from its nearest centroid.
    """
    kmeans = KMeans(k=num_clusters, weightCol="weight", seed=0, maxIter=100, tol=0.01)
    vectors = derive_columns(
        weighted_points, features=array_to_vector(array(*FEATURE_COLUMNS))
    )
    centroids = kmeans.fit(vectors).clusterCenters()
    mean_exprs = {
        name: f"sum({name} * weight) / sum(weight)" for name in FEATURE_COLUMNS
    }
    for _ in range(_MAX_STEPS):
        assignment = _find_nearest_centroid(centroids)["no"]
        cluster_means = sorted(
            summarize(
                weighted_points, assignment.alias("prediction"), **mean_exprs
            ).collect()
        )
        centroids = [mean[1:] for mean in cluster_means]
        nearest = _find_nearest_centroid(centroids)
        reassigned_fraction, farthest_point = weighted_points.select(
            F.sum(col("weight") * (nearest["no"] != assignment).cast("int"))
            / F.sum("weight"),
            F.max(struct(nearest["gap"], *FEATURE_COLUMNS)),
        ).first()
        if len(cluster_means) < num_clusters:
            centroids.append(farthest_point[1:])
        elif reassigned_fraction <= _MAX_STRAY_SHARE:
            return assignment, cluster_means
    raise RuntimeError(
        f"{num_clusters} clusters did not settle within {_MAX_STEPS} steps"
    )
