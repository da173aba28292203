"""Customer reports based on RFM scores and churn scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import (
    MONEY_TYPE,
    percentage,
    round_half_even,
    rounded_mean,
)
from tillroll.operators.churn.model import RISK_BANDS, risk_band
from tillroll.operators.histogram import histogram
from tillroll.operators.joins import join_summary
from tillroll.operators.ranking import seeded_random_order, select_top_rows
from tillroll.operators.rfm import METRICS
from tillroll.settings import SEED

# Options for the dashboard's risk threshold control, in percent.
RISK_THRESHOLDS = range(10, 95, 5)


def compute_customer_kpis(
    customers: DataFrame, scores: DataFrame, segment_col: str = "segment"
) -> DataFrame:
    """Return one row of customer KPIs. The churn metrics are 0 if `scores` is empty."""
    scored_count = F.count("*")
    churned_count = F.count_if(F.col("churned") == 1)
    churn_kpis = scores.agg(
        scored_count.alias("scored_customers"),
        churned_count.alias("churned_customers"),
        F.count_if(F.col("churn_risk_label") == "High").alias("high_risk"),
        F.zeroifnull(percentage(churned_count, scored_count)).alias("churn_rate_pct"),
    )
    customer_counts = customers.agg(
        F.count("*").alias("total_customers"),
        F.count_if(F.col(segment_col) == "Champions").alias("champions"),
    )
    return join_summary(customer_counts, churn_kpis)


def summarize_segments(customers: DataFrame, segment_col: str = "segment") -> DataFrame:
    """Compute each segment's customer count and share, total spend and mean RFM metrics."""
    segments = customers.groupBy(segment_col).agg(
        F.count("*").alias("customers"),
        F.sum(F.col("monetary").cast(MONEY_TYPE))
        .cast("double")
        .alias("total_monetary"),
        *(rounded_mean(name).alias(f"avg_{name}") for name in METRICS),
    )
    share = percentage(
        F.col("customers"), F.sum("customers").over(Window.partitionBy())
    )
    return segments.select(
        segment_col, "customers", share.alias("share_pct"), *segments.columns[2:]
    ).orderBy(F.desc("customers"), segment_col)


def sample_customers(
    customers: DataFrame, size: int = 1500, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample without replacement, adding `sample_no` and `population`."""
    sampled = select_top_rows(
        customers, seeded_random_order("customer_id", "sample", seed), size
    )
    return join_summary(
        sampled, customers.agg(F.count("*").alias("population"))
    ).select(F.col("list_rank").alias("sample_no"), "population", *customers.columns)


def compute_rfm_histograms(metrics: DataFrame, bins: int = 40) -> DataFrame:
    """Compute histograms of recency, frequency and monetary value."""
    values = metrics.select(
        F.lit(1).alias("weight"), *(F.col(m).cast(MONEY_TYPE) for m in METRICS)
    )
    return histogram(
        values.unpivot("weight", list(METRICS), "metric", "value"),
        bins,
        "customers",
        ["metric"],
    )


def compute_rfm_score_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per total RFM score."""
    return (
        customers.groupBy("rfm_score")
        .agg(F.count("*").alias("customers"))
        .orderBy("rfm_score")
    )


def get_top_customers(metrics: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top customers by spend, breaking ties by lowest customer id."""
    top_customers = select_top_rows(
        metrics.select("customer_id", *METRICS),
        [F.desc("monetary"), "customer_id"],
        limit,
    )
    return top_customers.withColumn("monetary", F.col("monetary").cast("double"))


def compute_risk_distribution(scores: DataFrame) -> DataFrame:
    """Count customers in each risk band, including empty bands."""
    band = risk_band(F.col("churn_probability"))
    counts = scores.agg(*(F.count_if(band == name).alias(name) for name in RISK_BANDS))
    return counts.unpivot([], list(RISK_BANDS), "churn_risk_label", "customers")


def compute_churn_probability_histogram(scores: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of churn probabilities."""
    values = scores.select(
        F.col("churn_probability").alias("value"), F.lit(1).alias("weight")
    )
    return histogram(values, bins, "customers")


def count_at_risk_by_threshold(
    scores: DataFrame, thresholds: Sequence[int] = RISK_THRESHOLDS
) -> DataFrame:
    """Return the count and percentage of customers at or above each churn threshold (in percent)."""
    counts = [
        F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(F.col("churn_probability") >= threshold_pct / 100).alias(
                "at_risk"
            ),
        )
        for threshold_pct in thresholds
    ]
    return (
        scores.agg(F.array(*counts).alias("counts"), F.count("*").alias("scored"))
        .select(F.inline("counts"), "scored")
        .withColumn("at_risk_pct", percentage(F.col("at_risk"), F.col("scored")))
        .drop("scored")
    )


def get_top_churn_risks(scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the customers most likely to churn, rounding probabilities after ranking and banding."""
    probability = F.col("churn_probability")
    return select_top_rows(scores, [probability.desc(), "customer_id"], limit).select(
        "list_rank",
        "customer_id",
        round_half_even(probability, 4).alias("churn_probability"),
        risk_band(probability).alias("churn_risk_label"),
    )


def build_churn_report(scores: DataFrame) -> DataFrame:
    """Union the risk bands, histogram, thresholds and top risks, keyed by `widget` and `item_no`."""
    band_no = F.array_position(F.lit(list(RISK_BANDS)), F.col("churn_risk_label")).cast(
        "int"
    )
    report = compute_risk_distribution(scores).select(
        F.lit("band").alias("widget"),
        band_no.alias("item_no"),
        "churn_risk_label",
        "customers",
    )
    widgets = {
        "histogram": compute_churn_probability_histogram(scores),
        "threshold": count_at_risk_by_threshold(scores).withColumnRenamed(
            "at_risk", "customers"
        ),
        "top": get_top_churn_risks(scores),
    }
    column_renames = dict.fromkeys(["bin_no", "threshold_pct", "list_rank"], "item_no")
    for name, widget_df in widgets.items():
        items = widget_df.withColumnsRenamed(column_renames).withColumn(
            "widget", F.lit(name)
        )
        report = report.unionByName(items, allowMissingColumns=True)
    totals = scores.agg(
        F.count("*").alias("scored_customers"),
        F.count_if(F.col("churned") == 1).alias("churned_customers"),
    )
    return join_summary(report, totals)


def revenue_at_risk(
    customers: DataFrame, scores: DataFrame, segment_col: str = "segment"
) -> DataFrame:
    """Compute total spend, and spend weighted by churn probability, per segment and risk band."""
    probability = F.col("churn_probability")
    monetary = F.col("monetary").cast(MONEY_TYPE)
    fallback_band = F.when(probability.isNull(), "Unscored").otherwise("Unbanded")
    return (
        customers.join(scores.select("customer_id", probability), "customer_id", "left")
        .groupBy(
            segment_col,
            F.coalesce(risk_band(probability), fallback_band).alias("risk_band"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum(monetary).cast("double").alias("total_monetary"),
            F.sum(probability * monetary.cast("double")).alias("revenue_at_risk"),
        )
    )
