"""Daily time series queries in DuckDB SQL."""

from tillroll.plans.lines_sql import HISTORY, HISTORY_AND_FEED


def _daily_revenue_sql(lines_query: str) -> str:
    return f"SELECT invoice_date AS ds, sum(total_amount)::DOUBLE AS y FROM ({lines_query}) GROUP BY ALL"


def _rolling_features_sql(series_query: str, partition_clause: str = "") -> str:
    lag_columns = ", ".join(
        f"""CASE WHEN count(*) OVER ({partition_clause}) > {k}
                 THEN coalesce(lag(y, {k}) OVER dated, first_value(y) OVER dated) END AS lag_{k}"""
        for k in (1, 7, 30)
    )
    return f"""
    SELECT *, avg(y) OVER (dated ROWS 6 PRECEDING) AS rolling_7d_mean,
           avg(y) OVER (dated ROWS 29 PRECEDING) AS rolling_30d_mean,
           coalesce(stddev_samp(y) OVER (dated ROWS 6 PRECEDING), 0) AS rolling_7d_std, {lag_columns}
    FROM ({series_query}) WINDOW dated AS ({partition_clause} ORDER BY ds)
    """


DAILY_REVENUE = _daily_revenue_sql(HISTORY)
PRODUCT_REVENUE = f"""
SELECT stock_code, invoice_date AS ds, sum(total_amount)::DOUBLE AS y
FROM ({HISTORY}) WHERE stock_code IS NOT NULL GROUP BY ALL
"""

DAILY_FEATURES = _rolling_features_sql(DAILY_REVENUE)
PRODUCT_DAILY_FEATURES = _rolling_features_sql(
    PRODUCT_REVENUE, "PARTITION BY stock_code"
)

DAILY_FEATURES_AFTER_FEED = f"""
SELECT latest.*,
       CASE WHEN earlier.y IS NULL THEN 'inserted' WHEN earlier.y <> latest.y THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM ({_rolling_features_sql(_daily_revenue_sql(HISTORY_AND_FEED))}) AS latest
LEFT JOIN ({DAILY_REVENUE}) AS earlier USING (ds)
"""

MONTHLY_SEASONALITY = f"""
SELECT number::INT AS month, strftime(make_date(2000, number, 1), '%b') AS month_name,
       count(y) AS days_with_sales, avg(y) AS avg_daily_revenue
FROM range(1, 13) AS months(number) LEFT JOIN ({DAILY_REVENUE}) ON month(ds) = number GROUP BY ALL
"""

SEQUENCE_WINDOWS = f"""
WITH scaled AS (
    SELECT stock_code, ds,
           coalesce((y - min(y) OVER own) / nullif(max(y) OVER own - min(y) OVER own, 0), 0)
               AS target,
           if(rank() OVER (own ORDER BY ds) <= 4 * count(*) OVER own // 5, 'train', 'validation')
               AS split_name
    FROM ({PRODUCT_REVENUE}) WINDOW own AS (PARTITION BY stock_code)
    QUALIFY count(*) OVER own >= 151
)
SELECT stock_code, ds, split_name,
       list(target) OVER (
           PARTITION BY stock_code, split_name ORDER BY ds ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
       ) AS inputs,
       target
FROM scaled QUALIFY len(inputs) = 30
"""
