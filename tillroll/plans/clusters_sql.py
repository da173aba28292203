"""Standardized RFM features in DuckDB SQL."""

from tillroll.plans.customers_sql import rfm_metrics_sql
from tillroll.plans.lines_sql import HISTORY

_UNSCALED_EXPRESSIONS = {
    "recency_z": "recency",
    "frequency_z": "ln(1 + frequency)",
    "monetary_z": "ln(1 + monetary::DOUBLE)",
}


def scaled_rfm_sql(lines: str) -> str:
    """Build SQL for the RFM z-scores of `lines`, using historical means and standard deviations."""
    z_scores = ", ".join(
        f"""coalesce(({expr} - (SELECT avg({expr}) FROM known))
                     / nullif((SELECT stddev_pop({expr}) FROM known), 0), 0) AS {name}"""
        for name, expr in _UNSCALED_EXPRESSIONS.items()
    )
    return f"""
    WITH known AS ({rfm_metrics_sql(HISTORY)}) SELECT customer_id, {z_scores} FROM ({rfm_metrics_sql(lines)})
    """


SCALED_RFM = scaled_rfm_sql(HISTORY)
