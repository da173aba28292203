"""Queries that detect data drift."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import drift as drift_jobs
from tillroll.jobs import tables
from tillroll.operators import drift
from tillroll.operators.churn import features
from tillroll.plans.lines import load_clean_history
from tillroll.sources.warehouse import Warehouse


def drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the churn features, test each for drift, and return results with retraining advice."""
    warehouse = Warehouse.scratch(spark)
    baskets = features.build_baskets(load_clean_history(spark, data_dir))
    warehouse.replace(tables.CHURN_FEATURES, features.build_churn_features(baskets))
    return drift_jobs.run(warehouse)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each churn feature for drift, choosing the test by sample size and cardinality."""
    customers = features.build_churn_features(load_clean_history(spark, data_dir))
    return drift_jobs.write_report(Warehouse.scratch(spark), customers)


def drift_exact_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift job's Kolmogorov-Smirnov tests with exact instead of asymptotic p-values."""
    samples = drift.split_by_position(
        features.build_churn_features(load_clean_history(spark, data_dir))
    )
    return drift.detect_ks_drift(*samples, features.FEATURES, exact=True)


def drift_between_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for drift between current features and the training features from 90 days earlier."""
    baseline_df, current_df = features.build_training_and_scoring_features(
        load_clean_history(spark, data_dir)
    )
    results = drift.detect_ks_drift(baseline_df, current_df, features.FEATURES)
    return drift.with_retraining_advice(results).drop("drift_share")


def approx_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month-over-month drift in quantities, prices and amounts."""
    return drift.approximate_monthly_drift(load_clean_history(spark, data_dir))
