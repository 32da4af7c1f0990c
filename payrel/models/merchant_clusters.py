"""Cluster merchants by their payment failure rate for each failure reason."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from payrel.functions.draws import DEFAULT_SEED
from payrel.functions.measures import is_failed
from payrel.operators.analysis import MIN_TXNS
from payrel.star import Star
from payrel.workspace import checkpoint, collect_small


def cluster_merchants(
    star: Star,
    num_clusters: int = 5,
    min_txns: int = MIN_TXNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a 1-based k-means ``cluster`` to each merchant with more than ``min_txns`` payments.

    A merchant's profile is the fraction of its payments that failed for each reason. No cluster
    is empty unless there are fewer distinct profiles than clusters.
    """
    merchants = checkpoint(
        build_merchant_profiles(star).where(col("total_txns") > min_txns)
    )
    assignments = merchants.withColumn("centre", lit(0))
    # Spark's k-means fails unless initialization finds k distinct points, so allow k init steps.
    if merchants.select("profile").distinct().count() > num_clusters:
        k_means = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed)
        model = (
            k_means.setFeaturesCol("profile").setPredictionCol("centre").fit(merchants)
        )
        assignments = model.transform(merchants)
    clustered = _fill_empty_clusters(assignments, num_clusters)
    return clustered.select("merchant_id", "total_txns", "failed_txns", "cluster")


def build_merchant_profiles(star: Star) -> DataFrame:
    """Return each merchant's counts and ``profile``: failure rates per reason, sorted by text."""
    reason_ids_by_text = star.reasons.groupBy("reason_text").agg(
        collect_list("reason_id")
    )
    failure_rates = [
        zeroifnull(count_if(is_failed() & col("reason_id").isin(ids)) / count("*"))
        for _, ids in sorted(collect_small(reason_ids_by_text, "failure reasons"))
    ]
    return star.txns.groupBy("merchant_id").agg(
        count("*").alias("total_txns"),
        count_if(is_failed()).alias("failed_txns"),
        array(*failure_rates or [lit(0.0)]).alias("profile"),
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Move one distinct profile into each empty cluster, then renumber the clusters from 1.

    K-means can leave a cluster empty. Splitting a profile off a cluster that has several distinct
    profiles fills the empty one and reduces within-cluster variance.
    """
    while True:
        profile_bounds = (
            assignments.groupBy("centre")
            .agg(F.min("profile"), F.max("profile"))
            .collect()
        )
        centroid_ids = sorted(centroid_id for centroid_id, _, _ in profile_bounds)
        split_candidates = [
            upper for _, lower, upper in profile_bounds if lower != upper
        ]
        if len(centroid_ids) >= num_clusters or not split_candidates:
            cluster_id = array_position(
                lit(centroid_ids).cast("array<int>"), col("centre")
            )
            return assignments.withColumn("cluster", cluster_id.cast("int"))
        should_reassign = col("profile") == lit(max(split_candidates))
        assignments = assignments.withColumn(
            "centre",
            when(should_reassign, centroid_ids[-1] + 1).otherwise(col("centre")),
        )
