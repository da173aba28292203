"""Customer behaviour features up to a cutoff, and churn labels from the period after it.

The cutoff is `churn_days` before the latest sale. Lines at or before it are the history, and a
customer with no line after it has churned. With `churn_days` 0, all lines are history.

Several functions accept a `source`: the stored lines, raw or clean, that their clean lines are read
from. It does not change the result. Values unaffected by duplicates are computed directly from it.
Without a source, the output of `build_baskets` may replace the clean lines, with the same results.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_interval, timestamp_literal, elapsed_days
from tillroll.functions.numbers import mean_amount, percentage, sample_stddev, squared
from tillroll.operators.cleaning import (
    repartition_by_keys,
    repartition_by_customer,
    filter_valid_lines,
)
from tillroll.operators.rfm import SCORES, with_recency, with_rfm_scores
from tillroll.session import materialize, materialize_columnar
from tillroll.settings import CHURN_DAYS

RECENT_DAYS = 30

# An invoice's nine aggregates use as much memory as several lines, so each task gets fewer rows.
INVOICE_WEIGHT = 4

BEHAVIOUR_FEATURES = (
    "total_revenue",
    "avg_order_value",
    "order_count",
    "unique_products",
    "avg_qty",
    "std_qty",
    "recency_days",
    "tenure_days",
    "purchase_freq_30d",
)
FEATURES = (*BEHAVIOUR_FEATURES, *SCORES)


def compute_churn_cutoff(
    sales: DataFrame, churn_days: int = CHURN_DAYS, timestamp_col: str = "invoice_ts"
) -> datetime | None:
    """Return the latest `timestamp_col` minus `churn_days`, or None if there are no sales."""
    latest_ts = sales.agg(F.max(timestamp_col)).toArrow()[0][0].as_py()
    return latest_ts and latest_ts - timedelta(days=churn_days)


def _resolve_cutoff(
    lines: DataFrame, churn_days: int, source: DataFrame | None
) -> datetime | None:
    """Compute the churn cutoff of clean lines, scanning `source` if given to avoid a shuffle."""
    return compute_churn_cutoff(
        lines if source is None else filter_valid_lines(source), churn_days
    )


def _aggregate_purchases(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    return lines.groupBy("customer_id", "invoice_no", "invoice_ts").agg(
        F.count("*").alias("lines"),
        F.sum("total_amount").alias("amount"),
        F.sum("quantity").alias("units"),
        F.sum(squared(F.col("quantity"))).alias("squared_units"),
        *extra_aggs,
    )


def build_baskets(lines: DataFrame) -> DataFrame:
    """Materialize each purchase's totals and `products`, reusing the partitioning from cleaning.

    Unmaterialized lines are reshuffled for the cutoff, the totals and the products. Baskets serve
    all three, and can be sampled for skewed customers and then repartitioned by customer.
    """
    return materialize_columnar(
        _aggregate_purchases(lines, F.collect_set("stock_code").alias("products"))
    )


def _has_basket_schema(df: DataFrame) -> bool:
    return "products" in df.columns


def compute_customer_activity(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Aggregate clean lines to one row per customer in a single pass.

    Each row has the behaviour features, null for a customer with no history, and the `churned`
    label. `at_cutoff` and `overall` hold the totals used for RFM scoring. "Order value" and the
    30-day "frequency" are based on lines, not invoices.
    """
    return _compute_activity_at_cutoffs(lines, [cutoff]).drop("cutoff_no")


def _compute_activity_at_cutoffs(
    lines: DataFrame, cutoffs: Sequence[datetime | None]
) -> DataFrame:
    """Compute activity at each cutoff, aggregating lines once and replicating only the totals."""
    if _has_basket_schema(lines):
        row_weight = INVOICE_WEIGHT * len(cutoffs)
        purchases = repartition_by_customer(
            lines, if_crowded="invoice_no", copies=row_weight
        )
        salt_cols = ["part"]
    else:
        purchases = _aggregate_purchases(lines)
        salt_cols = []
    exploded = purchases.withColumn(
        "cutoff_no", F.explode(F.lit(list(range(len(cutoffs)))))
    )
    invoice_ts = F.col("invoice_ts")
    cutoff_ts = F.array(*map(timestamp_literal, cutoffs))[exploded.cutoff_no]
    in_history = invoice_ts <= cutoff_ts
    is_recent = in_history & (invoice_ts >= cutoff_ts - day_interval(RECENT_DAYS))
    invoices = exploded.groupBy(
        "customer_id", *salt_cols, "cutoff_no", "invoice_no"
    ).agg(
        F.max(invoice_ts).alias("latest"),
        F.sum("amount").alias("spent"),
        F.sum(F.when(in_history, F.col("lines")).otherwise(0)).alias("past_lines"),
        F.sum(F.when(is_recent, F.col("lines")).otherwise(0)).alias("recent_lines"),
        F.min(F.when(in_history, invoice_ts)).alias("past_first"),
        F.max(F.when(in_history, invoice_ts)).alias("past_latest"),
        F.sum(F.when(in_history, F.col("amount"))).alias("past_spent"),
        F.sum(F.when(in_history, F.col("units"))).alias("units"),
        F.sum(F.when(in_history, F.col("squared_units"))).alias("squared_units"),
    )
    line_count = F.sum("past_lines")
    units = F.sum("units")
    revenue = F.sum("past_spent")
    first_ts = F.min("past_first")
    latest_ts = F.max("past_latest")
    order_count = F.count(F.when(F.col("past_lines") > 0, F.col("invoice_no")))
    totals_type = "struct<last_purchase: timestamp_ntz, frequency: bigint, monetary: decimal(38,4)>"
    return invoices.groupBy("customer_id", "cutoff_no").agg(
        revenue.cast("double").alias("total_revenue"),
        F.when(line_count > 0, mean_amount(revenue, line_count)).alias(
            "avg_order_value"
        ),
        order_count.alias("order_count"),
        F.try_divide(units, line_count).alias("avg_qty"),
        sample_stddev(line_count, units, F.sum("squared_units")).alias("std_qty"),
        elapsed_days(latest_ts, cutoff_ts).alias("recency_days"),
        elapsed_days(first_ts, latest_ts).alias("tenure_days"),
        F.sum("recent_lines").alias("purchase_freq_30d"),
        (F.max("latest") <= cutoff_ts).cast("int").alias("churned"),
        F.when(line_count > 0, F.struct(latest_ts, order_count, revenue))
        .cast(totals_type)
        .alias("at_cutoff"),
        F.struct(F.max("latest"), F.count("invoice_no"), F.sum("spent"))
        .cast(totals_type)
        .alias("overall"),
    )


def _get_first_purchases(lines: DataFrame, source: DataFrame | None) -> DataFrame:
    """Return the first purchase timestamp for each customer and product.

    There are nearly as many pairs as lines, so map-side aggregation gains nothing. Lines
    partitioned by customer can be grouped and counted without another shuffle.
    """
    group_keys = ["customer_id", "stock_code"]
    if source is not None:
        lines = filter_valid_lines(
            repartition_by_keys(source, "customer_id", if_crowded="stock_code")
        )
    elif _has_basket_schema(lines):
        exploded = lines.withColumn("stock_code", F.explode_outer("products"))
        lines = repartition_by_customer(exploded, if_crowded="stock_code")
        group_keys = [*group_keys, "part"]
    return lines.groupBy(*group_keys).agg(F.min("invoice_ts").alias("first_bought"))


def build_behaviour_features(
    lines: DataFrame, cutoff: datetime | None, source: DataFrame | None = None
) -> DataFrame:
    """Return `compute_customer_activity` plus the distinct product count over each history."""
    return _build_behaviour_at_cutoffs(lines, [cutoff], source).drop("cutoff_no")


def _build_behaviour_at_cutoffs(
    lines: DataFrame, cutoffs: Sequence[datetime | None], source: DataFrame | None
) -> DataFrame:
    """Build behaviour features at each cutoff, reusing the cutoff-independent first purchases."""
    first_ts = F.col("first_bought")
    product = F.col("stock_code")
    counts = F.array(
        *(F.count(F.when(first_ts <= timestamp_literal(c), product)) for c in cutoffs)
    )
    product_counts = (
        _get_first_purchases(lines, source)
        .groupBy("customer_id")
        .agg(counts.alias("counts"))
    )
    count_at_cutoff = F.when(
        F.col("at_cutoff").isNotNull(), F.get("counts", "cutoff_no")
    )
    activity = _compute_activity_at_cutoffs(lines, cutoffs).join(
        product_counts, "customer_id", "left"
    )
    return activity.withColumn("unique_products", count_at_cutoff).drop("counts")


def with_activity_rfm_scores(activity: DataFrame, totals_col: str) -> DataFrame:
    """Add RFM scores to materialized `activity` using its `at_cutoff` or `overall` totals."""
    customers = activity.filter(F.col(totals_col).isNotNull()).select(
        "*", f"{totals_col}.*"
    )
    return with_rfm_scores(with_recency(customers))


def build_churn_features(
    lines: DataFrame,
    rfm: DataFrame | None = None,
    churn_days: int = CHURN_DAYS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build features and a label for each customer with a history, with RFM scores over all lines.

    Pass `rfm` if those scores are already stored. They cover the label window, so target leakage
    inflates the metrics of a model trained on them; see `build_churn_features_at_cutoff`.
    """
    behaviour = build_behaviour_features(
        lines, _resolve_cutoff(lines, churn_days, source), source
    )
    if rfm is None:
        scored = with_activity_rfm_scores(materialize(behaviour), "overall")
    else:
        scored = behaviour.join(
            rfm.select("customer_id", *SCORES), "customer_id", "left"
        )
    return scored.filter(F.col("at_cutoff").isNotNull()).select(
        "customer_id", *FEATURES, "churned"
    )


def build_churn_features_at_cutoff(
    lines: DataFrame, churn_days: int = CHURN_DAYS, source: DataFrame | None = None
) -> DataFrame:
    """Like `build_churn_features`, but RFM scores use only the history to avoid target leakage."""
    cutoff = _resolve_cutoff(lines, churn_days, source)
    return _build_leak_free_features(
        materialize(build_behaviour_features(lines, cutoff, source))
    )


def build_training_and_scoring_features(
    lines: DataFrame, churn_days: int = CHURN_DAYS, source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return training features and unlabelled scoring features as of the latest sale.

    The training features match `build_churn_features_at_cutoff`. Both sets come from one pass, so
    the lines are deduplicated and aggregated only once.
    """
    latest_ts = _resolve_cutoff(lines, 0, source)
    cutoffs = [latest_ts and latest_ts - timedelta(days=churn_days), latest_ts]
    behaviour = materialize(_build_behaviour_at_cutoffs(lines, cutoffs, source))
    training, scoring = (
        _build_leak_free_features(behaviour.filter(F.col("cutoff_no") == i))
        for i in (0, 1)
    )
    return training, scoring.drop("churned")


def _build_leak_free_features(behaviour: DataFrame) -> DataFrame:
    return with_activity_rfm_scores(behaviour, "at_cutoff").select(
        "customer_id", *FEATURES, "churned"
    )


def build_churn_labels(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return only the label, recency and tenure of each customer with a history.

    Duplicate lines do not affect these values, so Catalyst skips the deduplication.
    """
    invoice_ts = F.col("invoice_ts")
    cutoff_ts = timestamp_literal(compute_churn_cutoff(lines, churn_days))
    latest_history_ts = F.max(F.when(invoice_ts <= cutoff_ts, invoice_ts))
    customers = lines.groupBy("customer_id").agg(
        elapsed_days(latest_history_ts, cutoff_ts).alias("recency_days"),
        elapsed_days(F.min(invoice_ts), latest_history_ts).alias("tenure_days"),
        (F.max(invoice_ts) <= cutoff_ts).cast("int").alias("churned"),
    )
    return customers.filter(F.col("recency_days").isNotNull())


def compute_churn_rate(labelled: DataFrame) -> DataFrame:
    """Return one row with the customer count, churner count and churn rate as a percentage."""
    customer_count = F.count("*")
    churner_count = F.count_if(F.col("churned") == 1)
    return labelled.agg(
        customer_count.alias("customers"),
        churner_count.alias("churners"),
        percentage(churner_count, customer_count).alias("churn_rate_pct"),
    )
