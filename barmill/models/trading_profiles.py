"""Cluster securities by their hourly trading activity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.bars import filter_valid_time_bars
from barmill.session import materialize

TRADING_HOURS = range(7, 16)

_HOUR_BY_SHARE_COLUMN = {f"share_{hour:02}": hour for hour in TRADING_HOURS}
_PROFILES_PER_TASK = 200_000


def build_hourly_profiles(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Return the hourly share of bars for securities with at least ``min_bars`` in trading hours."""
    hour = F.col("hour")
    return (
        filter_valid_time_bars(bars)
        .withColumn("hour", F.floor(F.col("second") / 3600))
        .filter(hour.between(TRADING_HOURS[0], TRADING_HOURS[-1]))
        .groupBy("isin")
        .agg(
            F.count("*").alias("bars"),
            *(
                F.avg((hour == h).cast("int")).alias(name)
                for name, h in _HOUR_BY_SHARE_COLUMN.items()
            ),
        )
        .filter(F.col("bars") >= min_bars)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each profile's k-means ``cluster`` and its ``distance`` from the cluster centroid.

    Uses the best of several seeded runs, since a single run can converge to a poor local optimum.
    """
    profiles = materialize(profiles)
    num_profiles, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct(*_HOUR_BY_SHARE_COLUMN)
    ).first()
    if num_distinct < 2:
        return profiles.selectExpr("isin", "bars", "0 AS cluster", "0D AS distance")
    # Random initialization depends on partitioning and row order, so make both deterministic.
    points = materialize(
        profiles.repartition(1 + math.ceil(num_profiles / _PROFILES_PER_TASK), "isin")
        .sortWithinPartitions("isin")
        .withColumn("features", array_to_vector(F.array(*_HOUR_BY_SHARE_COLUMN)))
    )
    kmeans = KMeans(
        k=min(num_clusters, num_distinct), maxIter=100, predictionCol="cluster"
    )
    models = (kmeans.fit(points, {kmeans.seed: seed}) for seed in range(restarts))
    # Round costs to nine significant digits so floating-point summation order cannot break ties.
    assignments = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    ).transform(points)
    # One row per cluster, so this is small enough to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in _HOUR_BY_SHARE_COLUMN)
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _HOUR_BY_SHARE_COLUMN
    )
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "isin", "bars", "cluster", F.sqrt(squared_distance).alias("distance")
    )
