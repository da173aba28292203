"""Sales queries in DuckDB SQL."""

from tillroll.functions.dates import MONTH_NAMES
from tillroll.plans.lines_sql import HISTORY, histogram_sql

_PERIOD_LINES = f"""
report_periods LEFT JOIN ({HISTORY})
  ON invoice_date >= coalesce(start_date, DATE '-infinity')
 AND invoice_date <= coalesce(end_date, DATE 'infinity')
"""


def _top_ten_sql(column: str) -> str:
    return f"""
    SELECT period_id,
           row_number() OVER (PARTITION BY period_id ORDER BY sum(total_amount) DESC, {column})::INT
               AS list_rank,
           {column}, sum(total_amount)::DOUBLE AS revenue
    FROM {_PERIOD_LINES} WHERE {column} IS NOT NULL
    GROUP BY period_id, {column} QUALIFY list_rank <= 10
    """


TOP_PRODUCTS = _top_ten_sql("description")
TOP_COUNTRIES = _top_ten_sql("country")

SALES_KPIS = f"""
SELECT period_id, coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS customers,
       avg(total_amount)::DOUBLE AS avg_order_value,
       sum(total_amount)::DOUBLE / count(DISTINCT invoice_date) AS avg_daily_revenue
FROM {_PERIOD_LINES} GROUP BY period_id
"""

REVENUE_BY_WEEKDAY = f"""
SELECT period_id, day_of_week::INT AS day_of_week,
       dayname(DATE '2024-01-01' + day_of_week::INT) AS day_name, revenue
FROM (SELECT period_id, unnest(range(7)) AS day_of_week FROM report_periods)
LEFT JOIN (
    SELECT period_id, isodow(invoice_date) - 1 AS day_of_week, sum(total_amount)::DOUBLE AS revenue
    FROM {_PERIOD_LINES} GROUP BY ALL
) USING (period_id, day_of_week)
"""

REVENUE_TREND = f"""
WITH lines AS ({HISTORY}),
calendar AS (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS ds
    FROM lines
),
periods AS (
    SELECT ds, unnest(['day', 'week', 'month']) AS granularity,
           unnest([ds, ds + (7 - isodow(ds))::INT, last_day(ds)]) AS period_end
    FROM calendar
)
SELECT granularity, period_end, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM periods LEFT JOIN lines ON ds = invoice_date GROUP BY ALL
"""

REVENUE_YEAR_MONTH = f"""
WITH lines AS (
    SELECT year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month, total_amount
    FROM ({HISTORY})
),
cells AS (
    SELECT year, unnest((SELECT list(DISTINCT month) FROM lines)) AS month
    FROM (SELECT DISTINCT year FROM lines)
)
SELECT year, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM cells LEFT JOIN lines USING (year, month) GROUP BY ALL
"""

REVENUE_HEAT_MAP = f"""
PIVOT ({REVENUE_YEAR_MONTH}) ON month_name IN {tuple(MONTH_NAMES)} USING sum(revenue) GROUP BY year
"""

_TRIMMED_AMOUNTS = f"""
WITH amounts AS (
    SELECT total_amount AS value, row_number() OVER (ORDER BY total_amount) - 1 AS place,
           99 * (count(*) OVER () - 1) AS hundredths
    FROM ({HISTORY})
)
SELECT 'amount' AS metric, value FROM amounts
WHERE 100 * value
    < (SELECT sum(value * greatest(100 - abs(100 * place - hundredths), 0)) FROM amounts)
"""
LINE_VALUE_HISTOGRAM = f"""
SELECT * EXCLUDE (metric) FROM ({histogram_sql(_TRIMMED_AMOUNTS, 60, "line_count")})
"""
