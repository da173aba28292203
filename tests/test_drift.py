import itertools
import math
import time

import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas, run_sql
from tillroll.operators import drift
from tillroll.plans import churn_sql, lines_sql
from tillroll.plans import drift as drift_queries


def ecdf_differences(a, b):
    grid = np.union1d(a, b)
    ecdfs = [
        np.searchsorted(np.sort(sample), grid, side="right") / len(sample)
        for sample in (a, b)
    ]
    return grid, np.abs(ecdfs[0] - ecdfs[1])


def chi_square_tail(x, dof):
    if dof <= 2:
        return math.erfc(math.sqrt(x / 2)) if dof == 1 else math.exp(-x / 2)
    term = (x / 2) ** (dof / 2 - 1) * math.exp(-x / 2) / math.gamma(dof / 2)
    return chi_square_tail(x, dof - 2) + term


def reference_drift_test(a, b):
    grid, ecdf_diff = ecdf_differences(a, b)
    p, q = (
        pd.Series(s).value_counts(normalize=True).reindex(grid, fill_value=0)
        for s in (a, b)
    )
    if len(a) > 1000 and len(grid) > 5:
        return "wasserstein", ecdf_diff[:-1] @ np.diff(grid) / max(np.std(a), 0.001)
    if len(a) > 1000:
        kl_terms = [s[s > 0] * np.log((2 * s / (p + q))[s > 0]) for s in (p, q)]
        return "jensen_shannon", math.sqrt(sum(terms.sum() for terms in kl_terms) / 2)
    if len(grid) > 5:
        scaled_ks_squared = ecdf_diff.max() ** 2 / (1 / len(a) + 1 / len(b))
        return "ks", -2 * sum(
            (-1) ** k * math.exp(-2 * k * k * scaled_ks_squared) for k in range(1, 999)
        )
    if len(grid) > 2:
        chi_square = len(b) * ((q - p) ** 2 / p).sum()
        return "chi_square", (
            chi_square_tail(chi_square, len(grid) - 1) if p.all() else 0
        )
    pooled = np.mean(np.concatenate([a, b]) == grid[0])
    variance = pooled * (1 - pooled) * (1 / len(a) + 1 / len(b))
    return "z", chi_square_tail((p - q).iloc[0] ** 2 / variance, 1) if variance else 1


def assert_report_matches(report, baseline, current):
    assert sorted(report.feature) == sorted(baseline.columns)
    for row in report.itertuples():
        test_name, score = reference_drift_test(
            *(sample[row.feature].to_numpy() for sample in (baseline, current))
        )
        assert (row.test_name, row.score) == (test_name, pytest.approx(score, rel=1e-9))
        assert row.drifted == (score >= 0.1 if len(baseline) > 1000 else score < 0.05)
    assert set(report.drift_share) == {report.drifted.mean()}


@pytest.mark.parametrize("baseline_rows", [1000, 1001])
def test_selects_drift_test_by_sample_size_and_cardinality(
    spark, many_partitions, baseline_rows
):
    rng = np.random.default_rng(0)

    def generate_sample(num_rows, shift):
        columns = {
            f"of_{cardinality}": rng.integers(0, cardinality, num_rows)
            for cardinality in range(1, 7)
        }
        return pd.DataFrame(columns).assign(
            spend=1e6 + rng.normal(shift, 5, num_rows),
            new=rng.integers(0, 3 + shift, num_rows),
        )

    baseline = generate_sample(baseline_rows, 0)
    current = generate_sample(300, 1)
    report_df = drift.build_drift_report(
        *map(spark.createDataFrame, (baseline, current)), baseline.columns
    )
    assert_report_matches(to_sorted_pandas(report_df), baseline, current)


def test_churn_feature_drift_report_matches_reference(spark, data_dir):
    dataset = (
        run_sql(data_dir, churn_sql.CHURN_FEATURES)
        .to_pandas()
        .sort_values("customer_id")
    )
    features = dataset.drop(columns=["customer_id", "churned"])
    split_index = 7 * len(dataset) // 10
    report = to_sorted_pandas(drift_queries.drift_report(spark, data_dir))
    assert_report_matches(report, features[:split_index], features[split_index:])


def values(spark, numbers):
    return spark.createDataFrame(
        [(n if n is None else float(n),) for n in numbers], "x double"
    )


@pytest.mark.parametrize(
    "current, expected",
    [
        ([*range(20), None, math.nan], [("x", 20, 20, 0, 1, False)]),
        (range(20, 40), [("x", 20, 20, 1, 0, True)]),
        ([None], []),
    ],
)
def test_ks_drift_handles_identical_disjoint_and_empty_samples(
    spark, current, expected
):
    results_df = drift.detect_ks_drift(
        values(spark, range(20)), values(spark, current), ["x"]
    )
    assert [tuple(row) for row in results_df.collect()] == expected


@pytest.mark.parametrize(
    "a", [[0, 1, 2, 4, 7], [0, 1, 2], [1, 3, 5, 7, 9, 11], [*range(2, 10)]]
)
def test_exact_p_value_matches_permutation_test(spark, a):
    pooled = range(12)
    b = np.setdiff1d(pooled, a)
    ks_statistics = [
        ecdf_differences(sample, np.setdiff1d(pooled, sample))[1].max()
        for sample in itertools.combinations(pooled, len(a))
    ]
    expected_p_value = np.mean(
        np.array(ks_statistics) >= ecdf_differences(a, b)[1].max() - 1e-12
    )
    result = drift.detect_ks_drift(
        values(spark, a), values(spark, b), ["x"], exact=True
    ).first()
    assert result.p_value == round(expected_p_value, 4)


@pytest.mark.parametrize("rows", [10_000, 10_004])
def test_exact_p_value_is_stable_across_sample_sizes(spark, rows):
    large_df = spark.range(rows).selectExpr(f"(id + 0.5) / {rows} AS x")
    small_df = spark.range(3).selectExpr("0.75 + id / 100 AS x")
    p_value = (
        drift.detect_ks_drift(large_df, small_df, ["x"], exact=True).first().p_value
    )
    assert p_value == pytest.approx(2 / 4**3, abs=0.001)


def test_exact_p_value_is_close_to_asymptotic_for_large_unequal_samples(spark):
    baseline_df = spark.range(7000).selectExpr("(id + 0.5) / 7000 AS x")
    current_df = spark.range(3000).selectExpr("(id + 0.5) / 3000 + 0.025 AS x")
    exact, asymptotic = (
        drift.detect_ks_drift(baseline_df, current_df, ["x"], use_exact).first()
        for use_exact in (True, False)
    )
    assert (
        exact.p_value == pytest.approx(asymptotic.p_value, abs=0.004)
        and not exact.drifted
    )


@pytest.mark.parametrize("drifted, advised", [(3, False), (4, True)])
def test_retraining_is_advised_when_over_30_percent_of_features_drift(
    spark, drifted, advised
):
    results_df = spark.range(10).selectExpr(f"id < {drifted} AS drifted")
    assert drift.summarize_drift(results_df).first().retrain_advised is advised
    assert drift.with_retraining_advice(results_df).first().retrain_advised is advised


def test_monthly_ks_estimates_are_close_to_exact_statistics(spark, data_dir):
    lines = run_sql(data_dir, lines_sql.HISTORY).to_pandas()
    lines_by_month = dict(list(lines.groupby(lines.invoice_ts.dt.to_period("M"))))
    result = to_sorted_pandas(drift_queries.approx_monthly_drift(spark, data_dir))
    assert len(result) == 3 * sum(
        month - 1 in lines_by_month for month in lines_by_month
    )
    for row in result.itertuples():
        month = pd.Period(row.month_start, "M")
        baseline, current = (
            lines_by_month[m][row.feature].astype(float) for m in (month - 1, month)
        )
        assert (row.baseline_rows, row.current_rows) == (len(baseline), len(current))
        assert row.ks_estimate == pytest.approx(
            ecdf_differences(baseline, current)[1].max(), abs=0.0015
        )
