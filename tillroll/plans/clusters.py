"""Queries that cluster customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import segmentation, tables
from tillroll.jobs.metrics import record_metrics
from tillroll.operators import rfm
from tillroll.operators.segmentation import density, kmeans, profile
from tillroll.operators.segmentation.points import (
    AXES,
    principal_components,
    with_points,
)
from tillroll.plans.lines import load_clean_history
from tillroll.session import materialize, repartition_for_parallelism
from tillroll.sources.warehouse import Warehouse


def scaled_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized recency, frequency and monetary features."""
    return with_points(
        rfm.compute_rfm_metrics(load_clean_history(spark, data_dir))
    ).select("customer_id", *AXES)


def kmeans_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of six k-means clusters and save the fitted model."""
    metrics = materialize(rfm.compute_rfm_metrics(load_clean_history(spark, data_dir)))
    return segmentation.cluster_customers(Warehouse.scratch(spark), metrics).select(
        "customer_id", F.col("cluster_id").alias("kmeans_cluster"), "centre_distance"
    )


def kmeans_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean metrics and business label of each of the six k-means clusters."""
    scored = materialize(rfm.rfm_scores(load_clean_history(spark, data_dir)))
    return profile.cluster_profile(
        segmentation.cluster_customers(Warehouse.scratch(spark), scored)
    )


def select_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette scores for 2 to 10 clusters, and flag the best count."""
    points = materialize(
        repartition_for_parallelism(scaled_rfm_features(spark, data_dir), "customer_id")
    )
    return kmeans.compare_cluster_counts(points, kmeans.fit_candidates(points))


def dbscan_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with DBSCAN and record the cluster and outlier counts as metrics."""
    points = materialize(scaled_rfm_features(spark, data_dir))
    clustered = materialize(density.dbscan(points).drop(*AXES))
    metrics = density.dbscan_summary(clustered).first().asDict()
    record_metrics(Warehouse.scratch(spark), "density", metrics)
    return clustered


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer clusters and outliers found by DBSCAN."""
    return density.dbscan_summary(
        density.dbscan(materialize(scaled_rfm_features(spark, data_dir)))
    )


def rfm_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto two principal components for plotting clusters."""
    return principal_components(scaled_rfm_features(spark, data_dir))


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RFM table, run the segmentation job, and return the segmented customers."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.RFM_SCORES, rfm.rfm_scores(load_clean_history(spark, data_dir))
    )
    return segmentation.run(warehouse).drop("r_score", "f_score", "m_score")
