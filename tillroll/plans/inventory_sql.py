"""Inventory queries in DuckDB SQL."""

from tillroll.plans.lines_sql import (
    FEED,
    HISTORY,
    exact_stddev_sql,
    round_half_even_sql,
)


def units(expr: str) -> str:
    """Build SQL that rounds `expr` to whole units."""
    return f"{round_half_even_sql(expr)}::BIGINT"


def status(stock_expr: str) -> str:
    """Build SQL that derives stock status by comparing `stock_expr` to the row's reorder point."""
    return f"""CASE WHEN {stock_expr} <= reorder_point THEN '🔴 Reorder Now'
                    WHEN 2 * {stock_expr} <= 3 * reorder_point THEN '🟡 Monitor' ELSE '🟢 OK' END"""


def recommendations_sql(lines_query: str) -> str:
    """Build SQL for demand statistics, reorder levels and priority per product in `lines_query`."""
    return f"""
    WITH lines AS (FROM ({lines_query}) WHERE stock_code IS NOT NULL),
    daily AS (
        SELECT stock_code, description, invoice_date, sum(quantity)::BIGINT AS sold
        FROM lines WHERE description IS NOT NULL GROUP BY ALL
    ),
    stats AS (
        SELECT stock_code, description, sum(sold) / count(*) AS avg_daily_demand,
               {exact_stddev_sql("sold")} AS std_daily_demand, max(sold) AS max_daily_demand,
               sum(sold)::BIGINT AS total_qty_sold, count(*) AS days_with_sales,
               std_daily_demand / (avg_daily_demand + 1e-8) AS demand_variability
        FROM daily GROUP BY stock_code, description
    ),
    levels AS (
        SELECT *, {units("1.65 * std_daily_demand * sqrt(7)")} AS safety_stock,
               {units("7 * avg_daily_demand + safety_stock")} AS reorder_point,
               greatest(1, {units("sqrt(7300 * avg_daily_demand / (0.2 + 1e-8))")}) AS eoq,
               {units("36 * avg_daily_demand")} AS simulated_current_stock,
               total_revenue * (1 + demand_variability) AS at_stake
        FROM stats JOIN (
            SELECT stock_code, sum(total_amount)::DOUBLE AS total_revenue FROM lines GROUP BY ALL
        ) USING (stock_code)
    )
    SELECT * EXCLUDE (at_stake), {status("simulated_current_stock")} AS stock_status,
           rank() OVER (ORDER BY at_stake DESC) + (count(*) OVER (PARTITION BY at_stake) - 1) / 2
               AS priority_score
    FROM levels
    """


def _what_if_sql(scenarios: str) -> str:
    return f"""
    SELECT *, avg_daily_demand * (1 + demand_change_pct / 100) AS adj_avg_daily,
           {units("service_z * std_daily_demand * sqrt(lead_time_days)")} AS adj_safety_stock,
           {units("adj_avg_daily * lead_time_days + adj_safety_stock")} AS adj_reorder_point
    FROM (FROM {scenarios} WHERE lead_time_days >= 0) LEFT JOIN ({RECOMMENDATIONS}) ON true
    """


DAILY_DEMAND = f"""
SELECT stock_code, description, invoice_date AS ds, sum(quantity)::BIGINT AS units
FROM ({HISTORY}) WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL
"""

RECOMMENDATIONS = recommendations_sql(HISTORY)

STATUS_COUNTS = f"""
SELECT stock_status, count(stock_code) AS products, sum(products) OVER ()::BIGINT AS total_products,
       100 * products / nullif(sum(products) OVER (), 0) AS share_pct
FROM (SELECT unnest(['🔴 Reorder Now', '🟡 Monitor', '🟢 OK']) AS stock_status)
LEFT JOIN ({RECOMMENDATIONS}) USING (stock_status) GROUP BY stock_status
"""

_STRESS_SCENARIO = (
    "(SELECT 20 AS demand_change_pct, 10 AS lead_time_days, 1.65 AS service_z)"
)
REORDER_LIST = f"""
SELECT stock_code, description, {round_half_even_sql("avg_daily_demand", 2)} AS avg_daily_demand,
       adj_safety_stock, adj_reorder_point, eoq, stock_status
FROM ({_what_if_sql(_STRESS_SCENARIO)}) WHERE stock_code IS NOT NULL
"""

VALID_STOCK_COUNTS = (
    "FROM stock_counts WHERE counted_at IS NOT NULL AND on_hand IS NOT NULL"
)
COUNTED_STOCK_STATUS = f"""
SELECT stock_code, description, reorder_point, eoq,
       coalesce(on_hand, simulated_current_stock) AS current_stock,
       if(on_hand IS NULL, 'assumed', 'counted') AS stock_source,
       {status("current_stock")} AS stock_status
FROM ({RECOMMENDATIONS}) LEFT JOIN (
    {VALID_STOCK_COUNTS}
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY counted_at DESC, count_id DESC) = 1
) USING (stock_code)
"""

TOP_PRIORITY = f"""
SELECT row_number() OVER (ORDER BY priority_score, stock_code, description)::INT AS list_rank,
       stock_code, description, left(description, 20) AS short_name, priority_score,
       avg_daily_demand, total_revenue, safety_stock, reorder_point, stock_status
FROM ({RECOMMENDATIONS}) QUALIFY list_rank <= 80
"""

LEVELS_BY_SCENARIO = f"""
SELECT scenario_id, stock_code, description, adj_avg_daily, adj_safety_stock, adj_reorder_point,
       reorder_point, eoq, stock_status
FROM ({_what_if_sql("what_if_scenarios")}) WHERE stock_code IS NOT NULL
"""

SCENARIO_IMPACT = f"""
SELECT scenario_id, count(stock_code) AS products,
       avg(100 * (adj_reorder_point - reorder_point) / (reorder_point + 1e-8)) AS avg_change_pct
FROM ({_what_if_sql("what_if_scenarios")}) GROUP BY scenario_id
"""

SERVICE_LEVELS = f"""
WITH starts AS (
    SELECT unnest(generate_series(
        (SELECT max(invoice_date) + 1 FROM ({HISTORY})),
        (SELECT max(invoice_date) - 6 FROM ({FEED})), INTERVAL 1 DAY))::DATE AS first_day
), sold AS (
    SELECT stock_code, description, first_day, sum(quantity)::BIGINT AS sold
    FROM ({FEED}) JOIN starts ON invoice_date BETWEEN first_day AND first_day + 6 GROUP BY ALL
), trial AS (
    SELECT *, CASE WHEN first_day IS NOT NULL THEN coalesce(sold, 0) END AS demand
    FROM ({RECOMMENDATIONS}) LEFT JOIN starts ON true
    LEFT JOIN sold USING (stock_code, description, first_day)
)
SELECT stock_code, description, reorder_point, count(demand) AS windows,
       count(*) FILTER (demand > reorder_point) AS short_windows,
       avg(demand) AS avg_window_demand, max(demand) AS peak_window_demand,
       100 * (windows - short_windows) / nullif(windows, 0) AS service_level_pct,
       service_level_pct >= 95 AS meets_target
FROM trial GROUP BY stock_code, description, reorder_point
"""
