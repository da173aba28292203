"""Queries on customers' RFM scores and segments."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import tables
from tillroll.operators import customer_history, rfm
from tillroll.operators.reports import customers
from tillroll.plans.lines import load_clean_history
from tillroll.sources.inputs import REPORT_PERIODS, read_input


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics, scores from 1 to 5 and segment."""
    return tables.RFM_SCORES.conform(
        rfm.rfm_scores(load_clean_history(spark, data_dir))
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles, for customer bases too large to sort often."""
    scored = rfm.with_approximate_rfm_scores(
        rfm.compute_rfm_metrics(load_clean_history(spark, data_dir))
    )
    return tables.RFM_SCORES.conform(scored).drop("segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each RFM segment's customer count, total spend and average metrics."""
    return customers.summarize_segments(
        rfm.rfm_scores(load_clean_history(spark, data_dir))
    )


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 1,500 scored customers."""
    return customers.sample_customers(rfm_scores(spark, data_dir).drop(*rfm.SCORES))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of recency, frequency and monetary value."""
    return customers.compute_rfm_histograms(
        rfm.compute_rfm_metrics(load_clean_history(spark, data_dir))
    )


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per total RFM score."""
    return customers.compute_rfm_score_distribution(rfm_scores(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by total spend."""
    return customers.get_top_customers(
        rfm.compute_rfm_metrics(load_clean_history(spark, data_dir))
    )


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize RFM segments as of the start of each month."""
    return customer_history.summarize_monthly_segments(
        load_clean_history(spark, data_dir)
    )


def rfm_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's scores and segment as of the end of each saved report period."""
    periods = read_input(spark, data_dir, REPORT_PERIODS)
    return customer_history.compute_scores_at_period_ends(
        load_clean_history(spark, data_dir), periods
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions and churned customers over the last 90 days."""
    return customer_history.compute_segment_transitions(
        load_clean_history(spark, data_dir)
    )
