"""The RFM queries in DuckDB SQL."""

from tillroll.plans.lines_sql import (
    HISTORY,
    HISTORY_AND_FEED,
    histogram_sql,
    round_half_even_sql,
)


def days_between_sql(start: str, end: str) -> str:
    """Build a SQL expression for the number of whole days from `start` to a later `end`."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def rfm_metrics_sql(lines: str) -> str:
    """Build SQL for the recency, frequency and exact monetary value of each customer in `lines`."""
    snapshot = "max(max(invoice_ts)) OVER () + INTERVAL 1 DAY"
    return f"""
    SELECT customer_id, max(invoice_ts) AS last_purchase,
           {days_between_sql("max(invoice_ts)", snapshot)} AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
    FROM ({lines}) GROUP BY customer_id
    """


def rfm_scores_sql(metrics: str, partition_clause: str = "") -> str:
    """Build SQL that adds RFM scores and the segment to the `metrics` query."""

    def quintile_sql(rank_function: str, order_by: str) -> str:
        rank = f"{rank_function} OVER ({partition_clause} ORDER BY {order_by})"
        count = f"count(*) OVER ({partition_clause})"
        return f"greatest(1, ceil(5 * ({rank} - 1) / greatest({count} - 1, 1)))::INT"

    return f"""
    SELECT * REPLACE (monetary::DOUBLE AS monetary), r_score + f_score + m_score AS rfm_score,
           CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
                WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
                WHEN r_score >= 3 AND f_score = 1 THEN 'Potential Loyalists'
                WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
                WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
                ELSE 'Others' END AS segment
    FROM (
        SELECT * EXCLUDE (last_purchase), 6 - {quintile_sql("rank()", "recency")} AS r_score,
               {quintile_sql("row_number()", "frequency, customer_id")} AS f_score,
               {quintile_sql("row_number()", "monetary, customer_id")} AS m_score
        FROM ({metrics})
    )
    """


CHURN_CUTOFF = f"(SELECT max(invoice_ts) - INTERVAL 90 DAY FROM ({HISTORY}))"
RFM_SCORES = rfm_scores_sql(rfm_metrics_sql(HISTORY))
RFM_SCORES_AT_CUTOFF = rfm_scores_sql(
    rfm_metrics_sql(f"FROM ({HISTORY}) WHERE invoice_ts <= {CHURN_CUTOFF}")
)

RFM_SCORES_AFTER_FEED = f"""
SELECT latest.*, earlier.segment AS previous_segment
FROM ({rfm_scores_sql(rfm_metrics_sql(HISTORY_AND_FEED))}) AS latest
LEFT JOIN ({RFM_SCORES}) AS earlier USING (customer_id)
"""

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(monetary) AS total_monetary, {round_half_even_sql("avg(recency)", 2)} AS avg_recency,
       {round_half_even_sql("avg(frequency)", 2)} AS avg_frequency,
       {round_half_even_sql("avg(monetary)", 2)} AS avg_monetary
FROM ({RFM_SCORES}) GROUP BY segment
"""

_METRIC_VALUES = f"""
SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
       unnest([recency, frequency, monetary]) AS value
FROM ({rfm_metrics_sql(HISTORY)})
"""
RFM_HISTOGRAMS = histogram_sql(_METRIC_VALUES, 40, "customers")

RFM_SCORE_DISTRIBUTION = (
    f"SELECT rfm_score, count(*) AS customers FROM ({RFM_SCORES}) GROUP BY ALL"
)

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY monetary DESC, customer_id)::INT AS list_rank,
       customer_id, recency, frequency, monetary::DOUBLE AS monetary
FROM ({rfm_metrics_sql(HISTORY)}) QUALIFY list_rank <= 20
"""

_MONTHLY_METRICS = f"""
WITH lines AS ({HISTORY}),
snapshots AS (
    SELECT unnest(generate_series(
        last_day(min(invoice_date)) + 1, last_day(max(invoice_date)) + 1, INTERVAL 1 MONTH
    )) AS moment
    FROM lines
)
SELECT moment::DATE AS snapshot_date, customer_id, max(invoice_ts) AS last_purchase,
       {days_between_sql("max(invoice_ts)", "moment")} AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
FROM snapshots JOIN lines ON invoice_ts < moment GROUP BY moment, customer_id
"""
MONTHLY_SEGMENTS = f"""
SELECT snapshot_date, segment, count(*) AS customers, sum(monetary) AS total_monetary,
       avg(recency) AS avg_recency
FROM ({rfm_scores_sql(_MONTHLY_METRICS, "PARTITION BY snapshot_date")}) GROUP BY ALL
"""

SEGMENT_TRANSITIONS = f"""
SELECT coalesce(earlier.segment, 'New') AS from_segment, latest.segment AS to_segment,
       count(*) AS customers, count(*) - count(spent) AS churned_customers,
       coalesce(sum(spent), 0)::DOUBLE AS revenue_since
FROM ({RFM_SCORES}) AS latest
LEFT JOIN ({RFM_SCORES_AT_CUTOFF}) AS earlier USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS spent FROM ({HISTORY})
    WHERE invoice_ts > {CHURN_CUTOFF} GROUP BY customer_id
) USING (customer_id)
GROUP BY ALL
"""

_PERIOD_METRICS = f"""
SELECT period_id, customer_id, snapshot_ts, max(invoice_ts) AS last_purchase,
       {days_between_sql("max(invoice_ts)", "snapshot_ts")} AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
FROM ({HISTORY}) JOIN (
    SELECT period_id, coalesce(end_date::TIMESTAMP, (SELECT max(invoice_ts) FROM ({HISTORY})))
                      + INTERVAL 1 DAY AS snapshot_ts
    FROM report_periods
) ON invoice_ts < snapshot_ts
GROUP BY period_id, customer_id, snapshot_ts
"""
RFM_SCORES_AT_PERIOD_ENDS = rfm_scores_sql(_PERIOD_METRICS, "PARTITION BY period_id")
