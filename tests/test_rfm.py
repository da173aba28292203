import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    create_cleaned_df,
    collect_column,
    to_sorted_pandas,
    make_invoice_line,
)
from tillroll.operators import customer_history, rfm
from tillroll.plans import customers

SCHEMA = (
    "cohort int, customer_id bigint, recency bigint, frequency bigint, monetary double"
)


def quintile(rank, count):
    return max(1, math.ceil(5 * (rank - 1) / max(count - 1, 1)))


def test_scores_match_pandas_qcut(spark, many_partitions):
    sizes = range(2, 25)
    rows = [
        (n, i, (i * 7) % n * 100 + i, 1, float(i % 3)) for n in sizes for i in range(n)
    ]
    scored_df = rfm.with_rfm_scores(spark.createDataFrame(rows, SCHEMA), by=["cohort"])
    for _, cohort in to_sorted_pandas(scored_df, "cohort", "customer_id").groupby(
        "cohort"
    ):
        assert list(cohort.r_score) == list(
            5 - pd.qcut(cohort.recency, 5, labels=False)
        )
        for score, metric in [("f_score", "frequency"), ("m_score", "monetary")]:
            ranks = cohort[metric].rank(method="first")
            assert list(cohort[score]) == list(1 + pd.qcut(ranks, 5, labels=False))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 4), min_size=1, max_size=14), min_size=8, max_size=8
    )
)
def test_recency_ties_get_minimum_rank(spark, cohorts):
    rows = [
        (n, i, days, 1, 1.0)
        for n, cohort in enumerate(cohorts)
        for i, days in enumerate(cohort)
    ]
    scored_df = rfm.with_rfm_scores(spark.createDataFrame(rows, SCHEMA), by=["cohort"])
    assert collect_column(scored_df, "r_score", "cohort", "customer_id") == [
        6 - quintile(sorted(cohort).index(days) + 1, len(cohort))
        for cohort in cohorts
        for days in cohort
    ]


def test_single_customer_metrics(spark):
    lines = [
        make_invoice_line("2024-01-01 23:00", "0.1", invoice_no=n)
        for n in ("1", "1 ", None)
    ]
    sales_df = create_cleaned_df(spark, lines)
    scored_row = rfm.rfm_scores(sales_df).first()
    assert scored_row[1:] == (1, 2, Decimal("0.3"), 5, 1, 1, 7, "Potential Loyalists")
    assert (
        rfm.compute_rfm_metrics(sales_df, datetime(2024, 1, 2, 1)).first().recency == 0
    )


def test_snapshots_count_invoice_spanning_months_once(spark):
    lines = [
        make_invoice_line("2024-01-31 23:59"),
        make_invoice_line("2024-02-01 00:00"),
        make_invoice_line("2024-04-10", invoice_no="2"),
    ]
    snapshots = to_sorted_pandas(
        customer_history.compute_monthly_metrics(create_cleaned_df(spark, lines)),
        "snapshot_date",
    )
    assert [day.month for day in snapshots.snapshot_date] == [2, 3, 4, 5]
    assert list(snapshots.recency) == [0, 29, 60, 21]
    assert list(snapshots.frequency) == [1, 1, 1, 2]
    assert list(snapshots.monetary) == [1, 2, 2, 3]


def compute_metrics_as_of(spark, lines, period_ends):
    periods_df = spark.createDataFrame(period_ends, "period_id bigint, end_date date")
    scored_df = customer_history.compute_scores_at_period_ends(
        create_cleaned_df(spark, lines), periods_df
    )
    return sorted(
        map(tuple, scored_df.select("period_id", "customer_id", *rfm.METRICS).collect())
    )


def test_period_end_metrics_count_invoice_once_from_earliest_date(spark):
    lines = [
        make_invoice_line("2024-01-31 23:59"),
        make_invoice_line("2024-02-01 00:00", "2"),
        make_invoice_line("2024-01-10", "4", invoice_no=None),
        make_invoice_line("2024-02-01 00:00", "8", customer_id=2),
        make_invoice_line("2024-01-30", invoice_no=None, customer_id=3),
        make_invoice_line(customer_id=None),
    ]
    period_ends = [(1, date(2023, 1, 1)), (2, date(2024, 1, 31)), (3, None)]
    assert compute_metrics_as_of(spark, lines * 2, period_ends) == [
        (2, 1, 0, 1, 5),
        (2, 3, 2, 0, 1),
        (3, 1, 1, 1, 7),
        (3, 2, 1, 1, 8),
        (3, 3, 3, 0, 1),
    ]


def test_period_end_metrics_handle_duplicate_periods_and_empty_inputs(spark):
    (row,) = compute_metrics_as_of(spark, [make_invoice_line()], [(1, None)] * 2)
    assert row[:4] == (1, 1, 1, 1)
    assert (
        compute_metrics_as_of(spark, [], [(1, None)])
        == compute_metrics_as_of(spark, [make_invoice_line()], [])
        == []
    )


def assert_near_exact_quintiles(scored):
    count = len(scored)
    rank_tolerance = int(0.001 * count)
    actual = {
        "recency": 6 - scored.r_score,
        "frequency": scored.f_score,
        "monetary": scored.m_score,
    }
    for metric, quintiles in actual.items():
        ranks = scored[metric].rank(method="min")
        lower_bound, upper_bound = (
            np.array([quintile(min(rank + offset, count), count) for rank in ranks])
            for offset in (-rank_tolerance, rank_tolerance)
        )
        assert ((lower_bound <= quintiles) & (quintiles <= upper_bound)).all()
        assert (quintiles.groupby(scored[metric]).nunique() == 1).all()


@pytest.mark.parametrize("count", [1, 2, 3, 7])
def test_approximate_scores_on_small_inputs(spark, count):
    rows = [(0, i, i // 2, 1, i * 0.5) for i in range(count)]
    scored_df = rfm.with_approximate_rfm_scores(spark.createDataFrame(rows, SCHEMA))
    assert_near_exact_quintiles(to_sorted_pandas(scored_df))


def test_approximate_scores_on_historical_data(spark, data_dir):
    assert_near_exact_quintiles(
        to_sorted_pandas(customers.approx_rfm_scores(spark, data_dir))
    )
