"""Definitions of all warehouse tables written by the jobs."""

from tillroll.functions.numbers import MONEY_TYPE, WIDE_INTEGER_TYPE
from tillroll.operators.forecasting.accuracy import MAPES
from tillroll.operators.forecasting.additive import COEFFICIENTS, PREDICTIONS
from tillroll.operators.inventory import PRODUCT
from tillroll.operators.rfm import SCORES
from tillroll.sources.csv_files import as_csv
from tillroll.sources.inputs import INVOICE_CSV_RECORDS, INVOICE_LINES
from tillroll.sources.table import Table


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_CUSTOMER_COLUMNS = {"customer_id": "bigint"}
_PRODUCT_COLUMNS = _columns_of_type("string", *PRODUCT)
_DATE_COLUMNS = {"ds": "date"}
_DATE_RANGE_COLUMNS = {"n_days": "bigint", "first_day": "date", "last_day": "date"}
_CHURN_RISK_COLUMNS = {"churn_probability": "double", "churn_risk_label": "string"}
_KS_RESULT_COLUMNS = {
    "ks_statistic": "double",
    "p_value": "double",
    "drifted": "boolean",
}

# Ingestion

CSV_INVOICE_LINES = Table(
    "csv_invoice_lines", {"record_id": "bigint", **INVOICE_LINES.columns}
)
CSV_QUARANTINE = Table(
    "csv_quarantine", {**INVOICE_CSV_RECORDS.columns, "reason": "string"}
)
CLEANED_LINES = Table(
    "cleaned_lines",
    {
        **INVOICE_LINES.columns,
        "total_amount": MONEY_TYPE,
        **_columns_of_type("int", "year", "month", "day_of_week"),
        "invoice_date": "date",
    },
    partition_by=("year", "month"),
    sort_by=("invoice_ts",),
)
CUSTOMER_TOTALS = Table(
    "customer_totals",
    {
        **_CUSTOMER_COLUMNS,
        "last_purchase": "timestamp_ntz",
        "frequency": "bigint",
        "monetary": MONEY_TYPE,
    },
    key=("customer_id",),
)
CUSTOMER_INVOICES = Table(
    "customer_invoices",
    {**_CUSTOMER_COLUMNS, "invoice_no": "string"},
    sort_by=("invoice_no", "customer_id"),
)
RFM_SCORES = Table(
    "rfm_scores",
    {
        **_CUSTOMER_COLUMNS,
        **_columns_of_type("bigint", "recency", "frequency"),
        "monetary": "double",
        **_columns_of_type("int", *SCORES),
        "segment": "string",
    },
)
DAILY_TOTALS = Table(
    "daily_totals",
    {**_DATE_COLUMNS, "y": MONEY_TYPE, "line_count": "bigint"},
    key=("ds",),
)
COUNTRY_DAILY_TOTALS = DAILY_TOTALS.per("country")
DAILY_SALES = Table(
    "daily_sales",
    {
        **_DATE_COLUMNS,
        **_columns_of_type(
            "double", "y", "rolling_7d_mean", "rolling_30d_mean", "rolling_7d_std"
        ),
        **_columns_of_type("double", "lag_1", "lag_7", "lag_30"),
    },
    key=("ds",),
)

# Segmentation

CLUSTER_MODEL = Table(
    "cluster_model",
    {
        "cluster_id": "int",
        **_columns_of_type("array<double>", "centre", "means", "deviations"),
    },
)
CLUSTER_COUNTS = Table(
    "cluster_counts",
    {
        "k": "int",
        "customers": "bigint",
        **_columns_of_type("double", "inertia", "silhouette"),
        "is_best": "boolean",
    },
)
CUSTOMER_MAP = Table(
    "customer_map",
    {
        **_CUSTOMER_COLUMNS,
        **_columns_of_type(
            "double", "pc1", "pc2", "pc1_variance_share", "pc2_variance_share"
        ),
    },
)
SEGMENTED_CUSTOMERS = Table(
    "segmented_customers",
    {
        **RFM_SCORES.columns,
        **_columns_of_type("int", "kmeans_cluster", "dbscan_cluster"),
        "business_segment": "string",
    },
)
CLUSTER_SUMMARY = Table(
    "cluster_summary",
    {
        "cluster_id": "int",
        "customers": "bigint",
        **_columns_of_type(
            "double", "avg_recency", "avg_frequency", "avg_monetary", "avg_rfm_score"
        ),
        "business_label": "string",
    },
)

# Forecasting

SERIES_PROFILE = Table(
    "series_profile",
    {
        **_DATE_RANGE_COLUMNS,
        "used_lag": "int",
        **_columns_of_type("double", "adf_statistic", "p_value"),
        "stationary": "boolean",
    },
)
ADDITIVE_MODEL = Table("additive_model", {**_DATE_RANGE_COLUMNS, **COEFFICIENTS})
ADDITIVE_FORECAST = Table(
    "additive_forecast",
    {**_DATE_COLUMNS, **_columns_of_type("double", "y", *PREDICTIONS)},
)
SEQUENCE_MODEL = Table(
    "sequence_model",
    {
        **_columns_of_type("double", "y_min", "y_range", "intercept"),
        "weights": "array<double>",
    },
)
SEQUENCE_FORECAST = Table("sequence_forecast", {**_DATE_COLUMNS, "yhat": "double"})
ENSEMBLE_FORECAST = Table(
    "ensemble_forecast",
    {
        **_DATE_COLUMNS,
        **_columns_of_type(
            "double",
            "yhat",
            "yhat_lower",
            "yhat_upper",
            "yhat_sequence",
            "yhat_ensemble",
        ),
    },
)
SCENARIO_FORECAST = Table(
    "scenario_forecast",
    {"scenario_id": "bigint", "date_text": "string", "forecast_revenue": "double"},
)
FORECAST_BACKTEST = Table(
    "forecast_backtest",
    {
        "cutoff": "date",
        **_DATE_COLUMNS,
        "fit_days": "bigint",
        **_columns_of_type("double", "y", *MAPES.values(), *MAPES),
    },
)
DEMAND_FORECAST = Table(
    "demand_forecast",
    {
        "stock_code": "string",
        **_DATE_COLUMNS,
        "history_days": "bigint",
        **_columns_of_type(
            "double", "yhat", "yhat_sequence", "yhat_ensemble", "fit_rmse"
        ),
    },
)
DEMAND_ADDITIVE_MODEL = Table(
    "demand_additive_model", {"stock_code": "string", **ADDITIVE_MODEL.columns}
)
DEMAND_SEQUENCE_MODEL = Table(
    "demand_sequence_model", {"stock_code": "string", **SEQUENCE_MODEL.columns}
)

# Churn

_BOOSTING_COLUMNS = {
    **_columns_of_type("int", "trees", "max_depth"),
    **_columns_of_type("double", "learning_rate", "row_share", "column_share"),
}
CHURN_FEATURES = Table(
    "churn_features",
    {
        **_CUSTOMER_COLUMNS,
        **_columns_of_type("double", "total_revenue", "avg_order_value"),
        **_columns_of_type("bigint", "order_count", "unique_products"),
        **_columns_of_type("double", "avg_qty", "std_qty"),
        **_columns_of_type(
            "bigint", "recency_days", "tenure_days", "purchase_freq_30d"
        ),
        **_columns_of_type("int", *SCORES, "churned"),
    },
)
CHURN_TRIALS = Table(
    "churn_trials",
    {
        "trial_no": "int",
        **_BOOSTING_COLUMNS,
        # Always null because MLlib trees do not support L1/L2 regularization of leaf weights.
        **_columns_of_type("double", "l1_penalty", "l2_penalty"),
        "fold_aucs": "array<double>",
        "mean_auc": "double",
        "is_best": "boolean",
    },
)
CHURN_MODEL = Table(
    "churn_model",
    {
        "features": "array<string>",
        **_BOOSTING_COLUMNS,
        "seed": "bigint",
        "base_log_odds": "double",
        "forest": "array<struct<feature:array<int>,threshold:array<double>,"
        "value:array<double>,weight:array<double>>>",
    },
)
CHURN_SCORES = Table(
    "churn_scores",
    {
        **_CUSTOMER_COLUMNS,
        **_CHURN_RISK_COLUMNS,
        "churned": "int",
        "is_test": "boolean",
    },
)
CHURN_ROC_CURVE = Table(
    "churn_roc_curve",
    {
        "threshold": "double",
        **_columns_of_type("bigint", "true_positives", "false_positives"),
        **_columns_of_type("double", "tpr", "fpr"),
    },
)
CHURN_CONFUSION_MATRIX = Table(
    "churn_confusion_matrix",
    {**_columns_of_type("string", "actual", "predicted"), "customers": "bigint"},
)
CHURN_CLASS_REPORT = Table(
    "churn_class_report",
    {
        "row_name": "string",
        **_columns_of_type(
            "bigint", "support", "predicted_active", "predicted_churned"
        ),
        **_columns_of_type("double", "precision", "recall", "f1", "accuracy"),
    },
)
CHURN_CONTRIBUTIONS = Table(
    "churn_contributions",
    {
        **_CUSTOMER_COLUMNS,
        "feature": "string",
        **_columns_of_type(
            "double", "feature_value", "contribution", "base_value", "log_odds"
        ),
    },
)
CHURN_IMPORTANCE = Table(
    "churn_importance",
    {"feature": "string", "mean_abs_contribution": "double", "importance_rank": "int"},
)

# The leakage-free model that predicts future churn, its training features, and its predictions.
LIVE_CHURN_MODEL = Table("live_churn_model", CHURN_MODEL.columns)
LIVE_CHURN_BASELINE = Table("live_churn_baseline", CHURN_FEATURES.columns)
LIVE_CHURN_SCORES = Table(
    "live_churn_scores", {**_CUSTOMER_COLUMNS, **_CHURN_RISK_COLUMNS, "churned": "int"}
)
CHURN_OUTLOOK = Table(
    "churn_outlook",
    {
        **_CUSTOMER_COLUMNS,
        "scored_at": "timestamp_ntz",
        **_columns_of_type("bigint", "recency_days", "order_count"),
        **_CHURN_RISK_COLUMNS,
    },
)

BUYING_SPELLS = Table(
    "buying_spells",
    {
        **_CUSTOMER_COLUMNS,
        **_columns_of_type("timestamp_ntz", "first_purchase", "last_purchase"),
    },
    key=("customer_id", "first_purchase"),
)
CUSTOMER_LAPSES = Table(
    "customer_lapses",
    {
        **_CUSTOMER_COLUMNS,
        **_columns_of_type(
            "timestamp_ntz", "last_purchase", "lapsed_at", "returned_at"
        ),
    },
    key=("customer_id", "last_purchase"),
)

# Inventory

INVENTORY_RECOMMENDATIONS = Table(
    "inventory_recommendations",
    {
        **_PRODUCT_COLUMNS,
        **_columns_of_type("double", "avg_daily_demand", "std_daily_demand"),
        **_columns_of_type(
            "bigint", "max_daily_demand", "total_qty_sold", "days_with_sales"
        ),
        **_columns_of_type("double", "demand_variability", "total_revenue"),
        **_columns_of_type(
            "bigint", "safety_stock", "reorder_point", "eoq", "simulated_current_stock"
        ),
        "stock_status": "string",
        "priority_score": "double",
    },
    sort_by=("priority_score", *PRODUCT),
)
FORECAST_REORDER_PLAN = Table(
    "forecast_reorder_plan",
    {
        "stock_code": "string",
        **_columns_of_type("double", "lead_time_demand", "avg_daily_forecast"),
        **_columns_of_type(
            "bigint", "safety_stock", "reorder_point", "eoq", "current_stock"
        ),
        **_columns_of_type("string", "stock_source", "stock_status"),
    },
)
REORDER_EXPORT = as_csv(
    Table(
        "reorder_list",
        {
            **_PRODUCT_COLUMNS,
            "avg_daily_demand": "double",
            **_columns_of_type(
                "bigint", "adj_safety_stock", "adj_reorder_point", "eoq"
            ),
            "stock_status": "string",
        },
    )
)
DAILY_DEMAND = Table(
    "daily_demand_by_month",
    {**_PRODUCT_COLUMNS, **_DATE_COLUMNS, "units": "bigint", "month": "date"},
    key=(*PRODUCT, "ds", "month"),
    partition_by=("month",),
    sort_by=PRODUCT,
)
DEMAND_SUMS = Table(
    "demand_sums",
    {
        **_PRODUCT_COLUMNS,
        **_columns_of_type(
            "bigint", "max_daily_demand", "total_qty_sold", "days_with_sales"
        ),
        "squared_units": WIDE_INTEGER_TYPE,
    },
    key=PRODUCT,
)
REORDER_POINTS = Table(
    "reorder_points",
    {
        **_PRODUCT_COLUMNS,
        "days_with_sales": "bigint",
        **_columns_of_type("double", "avg_daily_demand", "std_daily_demand"),
        **_columns_of_type("bigint", "safety_stock", "reorder_point"),
    },
    key=PRODUCT,
)
STOCK_ALERTS = Table(
    "stock_alerts",
    {
        "count_id": "bigint",
        **_columns_of_type("string", "description", "stock_code"),
        "counted_at": "timestamp_ntz",
        **_columns_of_type("bigint", "on_hand", "reorder_point"),
        "stock_status": "string",
    },
)

# Drift

DRIFT_RESULTS = Table(
    "drift_results",
    {
        "feature": "string",
        **_columns_of_type("bigint", "baseline_rows", "current_rows"),
        **_KS_RESULT_COLUMNS,
        "drift_share": "double",
        "retrain_advised": "boolean",
    },
)
LIVE_DRIFT_RESULTS = Table("live_drift_results", DRIFT_RESULTS.columns)
DRIFT_REPORT = Table(
    "drift_report",
    {
        "feature": "string",
        "distinct_values": "bigint",
        "test_name": "string",
        "score": "double",
        "drifted": "boolean",
        "drift_share": "double",
    },
)
LINE_BASELINE = Table(
    "line_baseline", {"feature": "string", "value": "double", "rows": "bigint"}
)
WEEKLY_VALUE_COUNTS = Table(
    "weekly_value_counts",
    {"week_start": "date", **LINE_BASELINE.columns},
    key=("week_start", "feature", "value"),
)
WEEKLY_LINE_DRIFT = Table(
    "weekly_line_drift",
    {
        "week_start": "date",
        "feature": "string",
        "current_rows": "bigint",
        **_KS_RESULT_COLUMNS,
    },
    key=("week_start", "feature"),
)

# Pipeline runs

RUN_LOG = Table(
    "run_log",
    {
        "stage_no": "int",
        **_columns_of_type("string", "stage", "status"),
        "output_rows": "bigint",
        "seconds": "double",
        **_columns_of_type("string", "inputs", "error", "request"),
    },
)

# The main output tables of the batch jobs, which can be exported as CSV.
RESULT_TABLES = {
    table.name: table
    for table in (
        CLEANED_LINES,
        RFM_SCORES,
        DAILY_SALES,
        SEGMENTED_CUSTOMERS,
        CLUSTER_SUMMARY,
        ADDITIVE_FORECAST,
        SEQUENCE_FORECAST,
        ENSEMBLE_FORECAST,
        CHURN_FEATURES,
        CHURN_SCORES,
        INVENTORY_RECOMMENDATIONS,
        DRIFT_RESULTS,
    )
}


def metrics_table(job_name: str) -> Table:
    """Return the table that stores a job's metrics and their optional targets."""
    return Table(
        f"{job_name}_metrics",
        {"metric": "string", **_columns_of_type("double", "value", "target")},
    )


def settings_table(table: Table) -> Table:
    """Return the table that stores the settings used to build `table`."""
    return Table(f"{table.name}_settings", {"settings": "string"})
