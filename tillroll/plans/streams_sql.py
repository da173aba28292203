"""Expected results of the streaming queries after all input is processed, in DuckDB SQL."""

from tillroll.plans.customers_sql import rfm_metrics_sql
from tillroll.plans.drift_sql import ks_tests_sql
from tillroll.plans.inventory_sql import (
    RECOMMENDATIONS,
    VALID_STOCK_COUNTS,
    recommendations_sql,
    status,
)
from tillroll.plans.lines_sql import FEED, HISTORY, HISTORY_AND_FEED

FEED_DAILY_SALES = f"""
SELECT country, invoice_date AS ds, sum(total_amount)::DOUBLE AS y, count(*) AS line_count
FROM ({FEED}) WHERE country IS NOT NULL GROUP BY ALL
"""

CUSTOMER_METRICS = (
    f"SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM ({rfm_metrics_sql(HISTORY)})"
)

REORDER_POINTS_AFTER_FEED = f"""
SELECT stock_code, description, days_with_sales, avg_daily_demand, std_daily_demand, safety_stock,
       reorder_point
FROM ({recommendations_sql(HISTORY_AND_FEED)})
"""

STOCK_ALERTS = f"""
SELECT count_id, description, stock_code, counted_at, on_hand, reorder_point,
       {status("on_hand")} AS stock_status
FROM ({VALID_STOCK_COUNTS}) JOIN ({RECOMMENDATIONS}) USING (stock_code)
WHERE 2 * on_hand <= 3 * reorder_point
"""

CUSTOMER_LAPSES = f"""
SELECT customer_id, invoice_ts AS last_purchase, invoice_ts + INTERVAL 90 DAY AS lapsed_at,
       lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_at
FROM (SELECT DISTINCT customer_id, invoice_ts FROM ({HISTORY}))
QUALIFY returned_at > lapsed_at OR (returned_at IS NULL AND max(invoice_ts) OVER () >= lapsed_at)
"""

_WEEKS_AND_BASELINE = f"""
WITH weekly AS (SELECT *, date_trunc('week', invoice_date)::DATE AS week_start FROM ({FEED}))
SELECT week_start, is_baseline, unnest(['quantity', 'unit_price', 'total_amount']) AS feature,
       unnest([quantity, unit_price, total_amount]) AS value
FROM (
    SELECT *, false AS is_baseline FROM weekly
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT week_start) FROM weekly)), true FROM ({HISTORY})
)
"""
WEEKLY_LINE_DRIFT = f"""
SELECT * EXCLUDE (baseline_rows) FROM ({ks_tests_sql(_WEEKS_AND_BASELINE, "week_start, feature")})
"""
