"""Detect lapses, where a customer made no purchase for `churn_days`, and subsequent returns."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_interval, timestamp_literal
from tillroll.operators.joins import join_summary
from tillroll.settings import CHURN_DAYS


def aggregate_purchase_days(lines: DataFrame) -> DataFrame:
    """Return the first and last purchase timestamps for each customer and day.

    A lapse cannot fit within a day, so daily granularity is enough to detect one. It also limits
    skew, as even the most active customer has at most one row per calendar day.
    """
    return lines.groupBy("customer_id", F.col("invoice_date").alias("ds")).agg(
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
    )


def sessionize_purchases(
    intervals: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Merge each customer's purchase days, or existing sessions, unless a lapse separates them."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_purchase", "last_purchase"
    )
    previous_end = F.max("last_purchase").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_purchase") > previous_end + day_interval(churn_days)
    return (
        intervals.withColumn("returns", is_new_session)
        .withColumn("spell", F.count_if("returns").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
        .drop("spell")
    )


def find_lapses(
    sessions: DataFrame, cutoff: datetime | None, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return one row per session, or purchase day, followed by a gap longer than `churn_days`.

    A final purchase at or before the churn `cutoff` starts an open lapse with a null `returned_at`.
    """
    last_purchase = F.col("last_purchase")
    returned_at = F.col("returned_at")
    customer_window = Window.partitionBy("customer_id").orderBy("first_purchase")
    next_purchase = F.lead("first_purchase").over(customer_window)
    candidates = sessions.select(
        "customer_id",
        last_purchase,
        (last_purchase + day_interval(churn_days)).alias("lapsed_at"),
        next_purchase.alias("returned_at"),
    )
    return candidates.filter(
        F.coalesce(
            returned_at > F.col("lapsed_at"), last_purchase <= timestamp_literal(cutoff)
        )
    )


def with_churn_outcomes(
    scores: DataFrame, lines: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add each customer's `returned_at` and `churned` outcome to scores that share one `scored_at`.

    For a customer who has not returned, `churned` stays null until the clean `lines` extend
    `churn_days` past `scored_at`.
    """
    scored_at = F.col("scored_at")
    invoice_ts = F.col("invoice_ts")
    deadline = scored_at + day_interval(churn_days)
    returning_customers = (
        join_summary(lines, scores.agg(F.max(scored_at).alias("scored_at")))
        .filter((invoice_ts > scored_at) & (invoice_ts <= deadline))
        .groupBy("customer_id")
        .agg(F.min(invoice_ts).alias("returned_at"))
    )
    scores_with_latest_ts = join_summary(
        scores, lines.agg(F.max(invoice_ts).alias("_latest"))
    )
    churned = F.when(F.col("returned_at").isNotNull(), 0).when(
        F.col("_latest") >= deadline, 1
    )
    outcomes = scores_with_latest_ts.join(returning_customers, "customer_id", "left")
    return outcomes.select(*scores.columns, "returned_at", churned.alias("churned"))
