"""Churn features in DuckDB SQL."""

from tillroll.plans.customers_sql import (
    CHURN_CUTOFF,
    RFM_SCORES,
    RFM_SCORES_AT_CUTOFF,
    days_between_sql,
)
from tillroll.plans.lines_sql import HISTORY, exact_stddev_sql


def _features_sql(cutoff: str, scores: str) -> str:
    return f"""
    WITH lines AS (SELECT *, {cutoff} AS cutoff FROM ({HISTORY})),
    behaviour AS (
        SELECT customer_id, sum(total_amount)::DOUBLE AS total_revenue,
               sum(total_amount * 10000)::HUGEINT / (count(*) * 10000) AS avg_order_value,
               count(DISTINCT invoice_no) AS order_count,
               count(DISTINCT stock_code) AS unique_products, sum(quantity) / count(*) AS avg_qty,
               {exact_stddev_sql("quantity")} AS std_qty,
               {days_between_sql("max(invoice_ts)", "cutoff")} AS recency_days,
               {days_between_sql("min(invoice_ts)", "max(invoice_ts)")} AS tenure_days,
               count(*) FILTER (invoice_ts >= cutoff - INTERVAL 30 DAY) AS purchase_freq_30d
        FROM lines WHERE invoice_ts <= cutoff GROUP BY customer_id, cutoff
    )
    SELECT behaviour.*, r_score, f_score, m_score, rfm_score,
           (customer_id NOT IN (SELECT customer_id FROM lines WHERE invoice_ts > cutoff))::INT
               AS churned
    FROM behaviour JOIN ({scores}) USING (customer_id)
    """


CHURN_FEATURES = _features_sql(CHURN_CUTOFF, RFM_SCORES)
CHURN_FEATURES_AT_CUTOFF = _features_sql(CHURN_CUTOFF, RFM_SCORES_AT_CUTOFF)
CURRENT_FEATURES = _features_sql(f"{CHURN_CUTOFF} + INTERVAL 90 DAY", RFM_SCORES)

CHURN_RATE = f"""
SELECT count(*) AS customers, count(*) FILTER (churned = 1) AS churners,
       100 * avg(churned) AS churn_rate_pct
FROM ({CHURN_FEATURES})
"""
