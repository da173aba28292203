"""Historical RFM snapshots and customer transitions between segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_interval, elapsed_days
from tillroll.operators.churn.features import (
    compute_churn_cutoff,
    compute_customer_activity,
    with_activity_rfm_scores,
)
from tillroll.operators.cleaning import repartition_by_customer
from tillroll.operators.joins import join_summary, cross_join_settings
from tillroll.operators.rfm import METRICS, customer_totals, with_rfm_scores
from tillroll.session import materialize
from tillroll.settings import CHURN_DAYS


def compute_monthly_metrics(lines: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics at the start of every month after their first purchase.

    Lines are aggregated once by customer and month. Snapshots are built from running totals of
    those aggregates, which avoids rescanning the lines.
    """
    dated_lines = lines.withColumn(
        "counts_from", F.add_months(F.trunc("invoice_date", "month"), 1)
    )
    month_keys = ["customer_id", "counts_from"]
    new_invoices = (
        dated_lines.dropna(subset=["invoice_no"])
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("counts_from").alias("counts_from"))
        .groupBy(*month_keys)
        .agg(F.count("*").alias("invoices"))
    )
    monthly_totals = materialize(
        dated_lines.groupBy(*month_keys)
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            F.sum("total_amount").alias("spent"),
        )
        .join(new_invoices, month_keys, "left")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("counts_from")
    valid_to = F.coalesce(
        F.add_months(F.lead("counts_from").over(customer_window), -1), F.col("final")
    )
    running_totals = join_summary(
        monthly_totals, monthly_totals.agg(F.max("counts_from").alias("final"))
    ).withColumns(
        {
            "frequency": F.sum(F.zeroifnull("invoices")).over(customer_window),
            "monetary": F.sum("spent").over(customer_window),
            "snapshots": F.sequence(
                "counts_from", valid_to, F.expr("INTERVAL 1 MONTH")
            ),
        }
    )
    snapshot_date = F.col("snapshot_date")
    return running_totals.withColumn("snapshot_date", F.explode("snapshots")).select(
        snapshot_date,
        "customer_id",
        elapsed_days(F.col("last_purchase"), snapshot_date.cast("timestamp_ntz")).alias(
            "recency"
        ),
        "frequency",
        "monetary",
    )


def summarize_monthly_segments(lines: DataFrame) -> DataFrame:
    """Compute each RFM segment's size, total spend and mean recency at the start of every month."""
    return (
        with_rfm_scores(
            materialize(compute_monthly_metrics(lines)), by=["snapshot_date"]
        )
        .groupBy("snapshot_date", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("monetary").cast("double").alias("total_monetary"),
            F.avg("recency").alias("avg_recency"),
        )
    )


def compute_scores_at_period_ends(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute point-in-time RFM scores from the lines up to and including each period's `end_date`.

    If `end_date` is null, the snapshot is taken one day after the latest line. Lines are first
    aggregated by invoice and day. Each invoice is counted on its first day only, so a task holds
    one total per customer and period regardless of the number of invoices.
    """
    invoice_ts = F.col("invoice_ts")
    invoices = materialize(
        lines.groupBy("customer_id", "invoice_no", "invoice_date").agg(
            F.max(invoice_ts).alias("invoice_ts"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    period_end = F.coalesce(F.col("end_date").cast("timestamp_ntz"), "_latest")
    snapshots = join_summary(
        periods, invoices.agg(F.max(invoice_ts).alias("_latest"))
    ).select("period_id", (period_end + day_interval(1)).alias("snapshot_ts"))
    repartitioned = repartition_by_customer(
        invoices, if_crowded="invoice_no", copies=periods.count()
    )
    invoice_days = repartitioned.withColumn(
        "first_day", _is_first_row(invoice_ts, "customer_id", "part", "invoice_no")
    )
    flagged_snapshots = snapshots.withColumn(
        "first_copy", _is_first_row(F.col("period_id"), *snapshots.columns)
    )
    prior_invoices = (
        cross_join_settings(invoice_days, flagged_snapshots)
        .filter(invoice_ts < F.col("snapshot_ts"))
        .withColumn("is_new", F.col("first_day") & F.col("first_copy"))
    )
    metrics = (
        customer_totals(prior_invoices, by=snapshots.columns, mark="is_new")
        .withColumn(
            "recency", elapsed_days(F.col("last_purchase"), F.col("snapshot_ts"))
        )
        .select("period_id", "customer_id", "snapshot_ts", *METRICS)
    )
    scored = with_rfm_scores(materialize(metrics), by=["period_id"])
    return scored.withColumn("monetary", F.col("monetary").cast("double"))


def _is_first_row(order_by: Column, *keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order_by)) == 1


def compute_segment_transitions(
    lines: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Aggregate customers, churners and revenue by segment transition since the churn cutoff.

    Customers first seen after the cutoff have a `from_segment` of 'New'.
    """
    activity = materialize(
        compute_customer_activity(
            lines, compute_churn_cutoff(lines, churn_days)
        ).select("customer_id", "churned", "at_cutoff", "overall")
    )
    cutoff_segments = with_activity_rfm_scores(activity, "at_cutoff").select(
        "customer_id", F.col("segment").alias("from_segment")
    )
    revenue_since_cutoff = F.col("overall.monetary") - F.zeroifnull(
        "at_cutoff.monetary"
    )
    return (
        with_activity_rfm_scores(activity, "overall")
        .join(cutoff_segments, "customer_id", "left")
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("churned").alias("churned_customers"),
            F.sum(revenue_since_cutoff).cast("double").alias("revenue_since"),
        )
    )
