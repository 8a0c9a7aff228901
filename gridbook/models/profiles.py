"""Cluster drivers by mean finishing position, consistency, efficiency and reliability."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, zeroifnull

from gridbook.functions.racing import is_classified
from gridbook.models.training import save_model
from gridbook.operators.relational import all_not_null
from gridbook.sources.scratch import materialize

log = logging.getLogger(__name__)

PROFILE_FEATURES = [
    "avg_position",
    "position_spread",
    "points_per_entry",
    "unclassified_rate",
]


def driver_profiles(results: DataFrame, min_entries: int = 5) -> DataFrame:
    """Compute profile features for drivers with at least `min_entries` results that have a finishing position.

    `min_entries` must be at least 2.
    """
    return (
        results.filter(all_not_null("driver_id", "position_order"))
        .groupBy("driver_id")
        .agg(
            count("*").alias("entries"),
            avg("position_order").alias("avg_position"),
            stddev_samp("position_order").alias("position_spread"),
            avg(zeroifnull("points")).alias("points_per_entry"),
            avg((~is_classified()).cast("int")).alias("unclassified_rate"),
        )
        .filter(col("entries") >= min_entries)
        .select("driver_id", *PROFILE_FEATURES)
    )


def cluster_driver_profiles(
    results: DataFrame, folder: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return `driver_profiles` with a `cluster` column assigned by k-means on the standardised features.

    The scaler and centroids are saved in `folder` as a `PipelineModel` that can score new drivers. With fewer than
    `k` distinct profiles, a warning is logged and each becomes its own centroid. With none, no model is saved.
    """
    profiles = materialize(driver_profiles(results))
    num_clusters = len(profiles.select(PROFILE_FEATURES).distinct().take(k))
    if num_clusters < k:
        log.warning(
            "Only %d different profiles, so there are as many clusters instead of %d",
            num_clusters,
            k,
        )
    if not num_clusters:
        return profiles.withColumn("cluster", lit(0))
    # KMeans cannot fit a single cluster, so fall back to BisectingKMeans, which can stop at one.
    estimator = (
        KMeans(k=num_clusters, maxIter=100, tol=0.005)
        if num_clusters > 1
        else BisectingKMeans()
    )
    stages = [
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        estimator.setSeed(seed).setPredictionCol("cluster"),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    save_model(model, folder)
    return model.transform(profiles).select(*profiles.columns, "cluster")
