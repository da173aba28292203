"""Customer recency, frequency and monetary value (RFM) metrics, scores and segments.

Among n customers, rank r falls in quintile max(1, ceil(5 * (r - 1) / (n - 1))), which differs from
`ntile`. Scoring finds the four customers at each metric's quintile boundaries and compares every
customer against them, which avoids joining ranks back.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_interval, timestamp_literal, elapsed_days
from tillroll.functions.numbers import MONEY_TYPE, integer_divide
from tillroll.operators.joins import join_summary
from tillroll.operators.ranking import select_rows_at_positions
from tillroll.session import materialize

METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score", "rfm_score")
_EXACT_TYPES = {"recency": "bigint", "frequency": "bigint", "monetary": MONEY_TYPE}
_QUINTILE_CUTS = (1, 2, 3, 4)


def customer_totals(
    lines: DataFrame, by: Sequence[str] = (), mark: str | None = None
) -> DataFrame:
    """Compute each customer's last purchase time, invoice count and exact total spend.

    `mark` optionally names a boolean column that is true on exactly one line of each invoice in a
    group. Counting flagged lines avoids holding distinct invoice numbers in memory.
    """
    invoice_no = F.col("invoice_no")
    invoice_count = (
        F.count(F.when(F.col(mark), invoice_no))
        if mark
        else F.count_distinct(invoice_no)
    )
    return lines.groupBy(*by, "customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        invoice_count.alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def with_recency(totals: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Add `recency`, the number of whole days from `last_purchase` to `snapshot`.

    `snapshot` defaults to one day after the latest purchase in `totals`.
    """
    if snapshot is None:
        default_snapshot = totals.agg(
            (F.max("last_purchase") + day_interval(1)).alias("_snapshot")
        )
        with_snapshot = join_summary(totals, default_snapshot)
    else:
        with_snapshot = totals.withColumn("_snapshot", timestamp_literal(snapshot))
    recency = elapsed_days(F.col("last_purchase"), F.col("_snapshot"))
    return with_snapshot.withColumn("recency", recency).drop("_snapshot")


def compute_rfm_metrics(
    lines: DataFrame, snapshot: datetime | None = None
) -> DataFrame:
    """Compute RFM metrics per customer, using only cleaned lines before `snapshot` if given."""
    if snapshot is not None:
        lines = lines.filter(F.col("invoice_ts") < timestamp_literal(snapshot))
    return with_recency(materialize(customer_totals(lines)), snapshot)


def rfm_scores(lines: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Compute each customer's RFM metrics, scores from 1 to 5 and segment from cleaned lines."""
    scored = with_rfm_scores(compute_rfm_metrics(lines, snapshot))
    return scored.select("customer_id", *METRICS, *SCORES, "segment")


def with_rfm_scores(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add exact quintile scores and the segment, ranking customers within each `by` group.

    Equal recencies share a score. Ties in frequency and monetary value are broken by customer ID,
    so each of those scores covers a fifth of the customers. `metrics` is read several times and
    should be stored or materialized.
    """

    def exceeds_bound(metric: str, index: int) -> Column:
        value = F.col(metric).cast(_EXACT_TYPES[metric])
        bound = F.get(f"_{metric}_bounds", index)
        if metric == "recency":
            return value > bound["value"]
        return F.struct(value.alias("value"), "customer_id") > bound

    quintiles = [
        _assign_quintile([exceeds_bound(metric, cut - 1) for cut in _QUINTILE_CUTS])
        for metric in METRICS
    ]
    with_bounds = join_summary(metrics, _compute_quintile_bounds(metrics, by), by)
    return _with_score_columns(with_bounds, *quintiles).select(
        *metrics.columns, *SCORES, "segment"
    )


def _compute_quintile_bounds(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the value and ID of the last customer in quintiles 1 to 4, per group and metric."""
    values = metrics.select(
        *by, "customer_id", *(F.col(metric).cast(MONEY_TYPE) for metric in METRICS)
    )
    boundary_rows = select_rows_at_positions(
        values.unpivot([*by, "customer_id"], list(METRICS), "metric", "value"),
        value="value",
        tie_breaker="customer_id",
        positions=lambda n: F.array(
            *(integer_divide(cut * (n - 1), 5) + 1 for cut in _QUINTILE_CUTS)
        ),
        by=[*by, "metric"],
    )

    def collect_bounds(metric: str) -> Column:
        bound = F.struct(
            F.col("value").cast(_EXACT_TYPES[metric]).alias("value"), "customer_id"
        )
        return F.collect_list(F.when(F.col("metric") == metric, bound)).alias(
            f"_{metric}_bounds"
        )

    return boundary_rows.groupBy(*by).agg(*map(collect_bounds, METRICS))


def with_approximate_rfm_scores(
    metrics: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Add scores from approximate quintile bounds, avoiding a sort.

    Equal values always share a score. Each bound's relative rank error is at most 1 / `accuracy`.
    """
    customer_count = max(metrics.count(), 1)
    quantile_levels = [
        (cut * (customer_count - 1) // 5 + 0.5) / customer_count
        for cut in _QUINTILE_CUTS
    ]
    values = {metric: F.col(metric).cast("double") for metric in METRICS}
    bounds = metrics.agg(
        *(
            F.percentile_approx(value, quantile_levels, accuracy).alias(
                f"_{metric}_bounds"
            )
            for metric, value in values.items()
        )
    )
    quintiles = [
        _assign_quintile(
            [value > F.get(f"_{metric}_bounds", cut - 1) for cut in _QUINTILE_CUTS]
        )
        for metric, value in values.items()
    ]
    return _with_score_columns(join_summary(metrics, bounds), *quintiles).select(
        *metrics.columns, *SCORES, "segment"
    )


def _assign_quintile(bounds_exceeded: Sequence[Column]) -> Column:
    return sum((exceeded.cast("int") for exceeded in bounds_exceeded), F.lit(1))


def _with_score_columns(
    df: DataFrame, r_quintile: Column, f_quintile: Column, m_quintile: Column
) -> DataFrame:
    r, f, m, total = (F.col(name) for name in SCORES)
    segment = (
        F.when(total >= 13, "Champions")
        .when((r >= 4) & (f >= 3), "Loyal Customers")
        .when((r >= 3) & (f == 1), "Potential Loyalists")
        .when((r <= 2) & (f >= 3), "At-Risk")
        .when((r == 1) & (f == 1), "Lost")
        .otherwise("Others")
    )
    return (
        df.withColumns(
            {"r_score": 6 - r_quintile, "f_score": f_quintile, "m_score": m_quintile}
        )
        .withColumn("rfm_score", r + f + m)
        .withColumn("segment", segment)
    )
