"""Cluster hubs by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.functions.values import has_status
from scanhouse.runtime import eager_checkpoint
from scanhouse.schemas import PICKED_UP

_SEEDS = range(50)


def hub_shift_clusters(facts: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Return each hub's pickup count, peak hour and ``cluster_id``, from k-means on its 24 hourly pickup shares.

    Clusters are never empty. Fewer than ``num_clusters`` are returned only if there are fewer distinct profiles.
    """
    pickups = facts.filter(has_status(PICKED_UP) & F.col("hub_id").isNotNull())
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24)))
    hubs = (
        pickups.select("hub_id", F.hour("event_time").alias("hour"))
        .groupBy("hub_id")
        .agg(F.count("*").alias("pickup_count"), hourly_counts.alias("by_hour"))
        .select(
            "hub_id",
            "pickup_count",
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("pickup_count")).alias(
                "profile"
            ),
        )
    )
    hubs = eager_checkpoint(hubs)
    k = min(num_clusters, hubs.select("profile").distinct().count())
    clustered = _k_means(hubs, k) if k > 1 else hubs.withColumn("cluster_id", F.lit(0))
    return clustered.select("hub_id", "pickup_count", "peak_hour", "cluster_id")


def _k_means(hubs: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    features_df = hubs.withColumn("features", array_to_vector(F.col("profile")))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-12,
            maxIter=1000,
            predictionCol="cluster_id",
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means found no split of the hubs into {num_clusters} clusters"
    )
