"""Kolmogorov-Smirnov drift tests in DuckDB SQL."""

from tillroll.plans.churn_sql import (
    CHURN_FEATURES,
    CHURN_FEATURES_AT_CUTOFF,
    CURRENT_FEATURES,
)


def ks_tests_sql(observations: str, keys: str) -> str:
    """Build SQL that runs one two-sample KS test per `keys` group.

    The `observations` query must return `keys`, `value` and `is_baseline`.
    """
    return f"""
    WITH steps AS (
        SELECT {keys}, sum(is_baseline::INT) OVER own AS a, sum(1 - is_baseline::INT) OVER own AS b,
               sum(is_baseline::INT) OVER (own ORDER BY value) AS a_so_far,
               sum(1 - is_baseline::INT) OVER (own ORDER BY value) AS b_so_far
        FROM ({observations}) WINDOW own AS (PARTITION BY {keys})
    ),
    gaps AS (
        SELECT {keys}, a, b, max(abs(a_so_far * b - b_so_far * a)) / (a * b) AS gap
        FROM steps WHERE a > 0 AND b > 0 GROUP BY {keys}, a, b
    ),
    tested AS (
        SELECT {keys}, a, b, gap,
               if(gap * sqrt(a * b / (a + b)) < 0.1, 1,
                  2 * sum(pow(-1, k - 1) * exp(-2 * k * k * gap * gap * a * b / (a + b)))) AS p
        FROM (SELECT *, unnest(range(1, 101)) AS k FROM gaps) GROUP BY {keys}, a, b, gap
    )
    SELECT {keys}, a::BIGINT AS baseline_rows, b::BIGINT AS current_rows,
           round_even(round(gap * 1e4, 10), 0) / 1e4 AS ks_statistic,
           round_even(p * 1e4, 0) / 1e4 AS p_value, p < 0.05 AS drifted
    FROM tested
    """


def _feature_drift_sql(samples: str) -> str:
    observations = f"""
    UNPIVOT (
        SELECT is_baseline, COLUMNS(* EXCLUDE (is_baseline, customer_id, churned))::DOUBLE
        FROM ({samples})
    ) ON COLUMNS(* EXCLUDE (is_baseline)) INTO NAME feature VALUE value
    """
    return f"""
    SELECT *, avg(drifted::INT) OVER () AS drift_share,
           avg(drifted::INT) OVER () > 0.3 AS retrain_advised
    FROM ({ks_tests_sql(observations, "feature")})
    """


DRIFT_BETWEEN_SLICES = _feature_drift_sql(f"""
SELECT *, row_number() OVER (ORDER BY customer_id) <= 7 * count(*) OVER () // 10 AS is_baseline
FROM ({CHURN_FEATURES})
""")

_BASELINE_AND_CURRENT_FEATURES = f"""
SELECT *, true AS is_baseline FROM ({CHURN_FEATURES_AT_CUTOFF})
UNION ALL SELECT *, false FROM ({CURRENT_FEATURES})
"""
DRIFT_BETWEEN_CUTOFFS = f"SELECT * EXCLUDE (drift_share) FROM ({_feature_drift_sql(_BASELINE_AND_CURRENT_FEATURES)})"
