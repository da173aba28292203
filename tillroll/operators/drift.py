"""Statistical tests for feature drift between a baseline and a current dataset.

Rows are first aggregated to counts per feature and value. Every test runs on those counts, so all
features are tested in one pass and skewed values add no extra cost.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.interleavings import exact_ks_tail
from tillroll.functions.numbers import array_literal, floor_share, round_half_even
from tillroll.functions.probability import chi_square_tail, kolmogorov_tail
from tillroll.operators.ranking import with_position, with_running_totals
from tillroll.session import materialize

SIGNIFICANCE_LEVEL = 0.05
RETRAIN_DRIFT_SHARE = 0.3

# Thresholds the drift report uses to select a test and to flag drift by distance.
LARGE_BASELINE_ROWS = 1000
LOW_CARDINALITY_THRESHOLD = 5
DISTANCE_THRESHOLD = 0.1
MIN_STDDEV = 0.001

LINE_FEATURES = ("quantity", "unit_price", "total_amount")


def get_numeric_features(
    df: DataFrame, exclude: Sequence[str] = ("customer_id", "churned")
) -> list[str]:
    """Return the numeric column names, excluding the id and label by default."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def split_by_position(
    df: DataFrame, order_by: str = "customer_id", baseline_fraction: float = 0.7
) -> tuple[DataFrame, DataFrame]:
    """Split the sorted rows into baseline (the first floor(fraction * n)) and current (the rest)."""
    ranked = with_position(df, [order_by])
    is_baseline = F.col("position") <= floor_share(
        F.col("population"), baseline_fraction
    )
    return ranked.where(is_baseline).select(*df.columns), ranked.where(
        ~is_baseline
    ).select(*df.columns)


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `rows` per group, feature and value, excluding missing values."""
    values = df.select(*by, *(F.col(name).cast("double") for name in features))
    return (
        values.unpivot(list(by), list(features), "feature", "value")
        .dropna(subset=["value"])
        .groupBy(*by, "feature", "value")
        .agg(F.count("*").alias("rows"))
    )


def _compute_distributions(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each sample's count, running count and total count per feature and value."""
    feature_cols = [F.col(name).cast("double") for name in features]
    combined = baseline.select(F.lit(True).alias("is_baseline"), *feature_cols).union(
        current.select(F.lit(False), *feature_cols)
    )
    counts = (
        combined.unpivot("is_baseline", list(features), "feature", "value")
        .dropna(subset=["value"])
        .groupBy("feature", "value")
        .agg(
            F.count_if("is_baseline").alias("baseline"),
            F.count_if(~F.col("is_baseline")).alias("current"),
        )
        .withColumn("baseline_sum", F.col("value") * F.col("baseline"))
    )
    weight_cols = ["baseline", "current", "baseline_sum"]
    running_totals = with_running_totals(counts, ["value"], weight_cols, ["feature"])
    return running_totals.where(
        (F.col("total_baseline") > 0) & (F.col("total_current") > 0)
    )


def _cdf_distance(inclusive: bool = True) -> Column:
    """Return the distance between the two empirical CDFs at the row's value, or just below it."""
    baseline, current = (
        F.col(f"running_{sample}") - (0 if inclusive else F.col(sample))
        for sample in ("baseline", "current")
    )
    n1 = F.col("total_baseline").cast("double")
    n2 = F.col("total_current").cast("double")
    return F.abs(baseline * n2 - current * n1) / (n1 * n2)


def _sample_sizes() -> list[Column]:
    return [
        F.max("total_baseline").alias("baseline_rows"),
        F.max("total_current").alias("current_rows"),
    ]


def _asymptotic_p_value() -> Column:
    n1 = F.col("baseline_rows").cast("double")
    n2 = F.col("current_rows").cast("double")
    return kolmogorov_tail(F.col("gap") * F.sqrt(n1 * n2 / (n1 + n2)))


def _exact_p_value() -> Column:
    @F.pandas_udf("double")
    def compute_p_values(
        n1: pd.Series, n2: pd.Series, ks_statistic: pd.Series
    ) -> pd.Series:
        return pd.Series(map(exact_ks_tail, n1, n2, ks_statistic), dtype="float64")

    return compute_p_values("baseline_rows", "current_rows", "gap")


def _evaluate_ks_tests(
    ks_stats: DataFrame, keys: Sequence[str], exact: bool = False
) -> DataFrame:
    results = ks_stats.withColumn(
        "p", _exact_p_value() if exact else _asymptotic_p_value()
    )
    return results.select(
        *keys,
        "baseline_rows",
        "current_rows",
        round_half_even(F.col("gap"), 4, tolerance=1e-15).alias("ks_statistic"),
        round_half_even(F.col("p"), 4, tolerance=1e-15).alias("p_value"),
        (F.col("p") < SIGNIFICANCE_LEVEL).alias("drifted"),
    )


def detect_ks_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    exact: bool = False,
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each feature that has values in both samples.

    P-values are asymptotic by default. With `exact` they are exact at any sample size, which costs
    one task per feature and only matters when a sample is small.
    """
    ks_stats = (
        _compute_distributions(baseline, current, features)
        .groupBy("feature")
        .agg(*_sample_sizes(), F.max(_cdf_distance()).alias("gap"))
    )
    return _evaluate_ks_tests(
        ks_stats.repartition(len(features)) if exact else ks_stats, ["feature"], exact
    )


def detect_ks_drift_by_group(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Test each group of `current` against one `baseline`; both are outputs of `value_counts`.

    The maximum CDF distance occurs at, or just below, one of the group's own values. The baseline
    CDF is therefore looked up at those values instead of being replicated for each group.
    """
    lookup_values = current.select("feature", "value", F.lit(0).alias("rows"))
    baseline_counts = (
        baseline.unionByName(lookup_values)
        .groupBy("feature", "value")
        .agg(F.sum("rows").alias("baseline"))
    )
    current_totals = with_running_totals(
        current.withColumnRenamed("rows", "current"),
        ["value"],
        ["current"],
        [*by, "feature"],
    )
    ks_stats = (
        with_running_totals(baseline_counts, ["value"], ["baseline"], ["feature"])
        .where(F.col("total_baseline") > 0)
        .join(current_totals, ["feature", "value"])
        .groupBy(*by, "feature")
        .agg(
            *_sample_sizes(),
            F.max(F.greatest(_cdf_distance(), _cdf_distance(inclusive=False))).alias(
                "gap"
            ),
        )
    )
    return _evaluate_ks_tests(ks_stats, [*by, "feature"])


def with_retraining_advice(results: DataFrame) -> DataFrame:
    """Add the share of drifted features, and whether it exceeds 30%, to per-feature results."""
    drift_share = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy())
    return results.withColumn("drift_share", drift_share).withColumn(
        "retrain_advised", F.col("drift_share") > RETRAIN_DRIFT_SHARE
    )


def summarize_drift(results: DataFrame) -> DataFrame:
    """Return one row with the tested and drifted feature counts, and whether to retrain."""
    drift_share = F.avg(F.col("drifted").cast("int"))
    return results.agg(
        F.count("*").alias("features"),
        F.count_if("drifted").alias("drifted_features"),
        drift_share.alias("drift_share"),
        F.coalesce(drift_share > RETRAIN_DRIFT_SHARE, F.lit(False)).alias(
            "retrain_advised"
        ),
    )


def build_drift_report(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Check each feature for drift, selecting the test by sample size and cardinality.

    A large baseline makes any shift significant, so a distance is used: Wasserstein, or
    Jensen-Shannon for low cardinality. A small baseline uses a p-value: Kolmogorov-Smirnov,
    chi-square for low cardinality, or a z-test for binary features.
    """
    is_large = F.col("baseline_rows") > LARGE_BASELINE_ROWS
    cardinality = F.col("distinct_values")
    stddev = F.greatest(F.sqrt("variance"), F.lit(MIN_STDDEV))
    chi_square_p_value = chi_square_tail(F.col("pearson"), cardinality - 1)
    scores = {
        "wasserstein": F.col("area") / stddev,
        "jensen_shannon": F.sqrt(F.greatest("divergence", F.lit(0.0))),
        "ks": _asymptotic_p_value(),
        "chi_square": F.when(F.col("has_new_value"), 0.0).otherwise(chi_square_p_value),
        "z": chi_square_tail(F.coalesce("z_squared", F.lit(0.0)), 1),
    }
    test_name = (
        F.when(is_large & (cardinality > LOW_CARDINALITY_THRESHOLD), "wasserstein")
        .when(is_large, "jensen_shannon")
        .when(cardinality > LOW_CARDINALITY_THRESHOLD, "ks")
        .when(cardinality > 2, "chi_square")
        .otherwise("z")
    )
    score = F.coalesce(
        *(F.when(F.col("test_name") == name, s) for name, s in scores.items())
    )
    drifted = F.when(is_large, F.col("score") >= DISTANCE_THRESHOLD).otherwise(
        F.col("score") < SIGNIFICANCE_LEVEL
    )
    report = (
        _compute_report_statistics(_compute_distributions(baseline, current, features))
        .withColumn("test_name", test_name)
        .withColumn("score", score)
        .select("feature", cardinality, "test_name", "score", drifted.alias("drifted"))
    )
    return with_retraining_advice(report).drop("retrain_advised")


def _compute_report_statistics(distributions: DataFrame) -> DataFrame:
    value = F.col("value")
    n1 = F.col("total_baseline")
    n2 = F.col("total_current")
    p = F.col("baseline") / n1
    q = F.col("current") / n2
    pooled = (F.col("baseline") + F.col("current")) / (n1 + n2)
    mean = F.col("total_baseline_sum") / n1
    kl_terms = [
        F.when(s > 0, s * F.log(2 * s / (p + q))).otherwise(0.0) for s in (p, q)
    ]
    squared_diff = F.pow(q - p, 2)
    return distributions.groupBy("feature").agg(
        *_sample_sizes(),
        F.count("*").alias("distinct_values"),
        F.max(_cdf_distance()).alias("gap"),
        # Area between the CDFs. Summation by parts avoids having to look up the next row.
        F.sum(
            (value - mean) * (_cdf_distance(inclusive=False) - _cdf_distance())
        ).alias("area"),
        F.sum(p * F.pow(value - mean, 2)).alias("variance"),
        F.sum((kl_terms[0] + kl_terms[1]) / 2).alias("divergence"),
        F.sum(F.try_divide(n2 * squared_diff, p)).alias("pearson"),
        F.bool_or(p == 0).alias("has_new_value"),
        F.max(
            F.try_divide(squared_diff, pooled * (1 - pooled) * (1 / n1 + 1 / n2))
        ).alias("z_squared"),
    )


def approximate_monthly_drift(
    lines: DataFrame, features: Sequence[str] = LINE_FEATURES, num_quantiles: int = 1000
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic between each month of lines and the previous month.

    Each month is reduced to a quantile sketch in one pass. The estimate is within about
    1.2 / `num_quantiles` of the exact statistic.
    """
    probabilities = array_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    )
    sketches = materialize(
        lines.groupBy(F.trunc("invoice_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("current_rows"),
            *(
                F.percentile_approx(
                    F.col(name).cast("double"), probabilities, 10 * num_quantiles
                ).alias(name)
                for name in features
            ),
        )
        .unpivot(["month_start", "current_rows"], list(features), "feature", "current")
    )
    previous_month = sketches.select(
        F.add_months("month_start", 1).alias("month_start"),
        "feature",
        F.col("current_rows").alias("baseline_rows"),
        F.col("current").alias("baseline"),
    )

    def build_cdf_steps(sketch_col: str, step: int) -> Column:
        return F.transform(
            sketch_col, lambda v: F.struct(v.alias("value"), F.lit(step).alias("step"))
        )

    keys = ["month_start", "feature", "baseline_rows", "current_rows"]
    return (
        sketches.join(previous_month, ["month_start", "feature"])
        .select(
            *keys,
            F.inline(
                F.concat(build_cdf_steps("baseline", -1), build_cdf_steps("current", 1))
            ),
        )
        .withColumn(
            "lead", F.sum("step").over(Window.partitionBy(*keys).orderBy("value"))
        )
        .groupBy(*keys)
        .agg((F.max(F.abs("lead")) / num_quantiles).alias("ks_estimate"))
    )
