from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_cleaned_df,
    collect_column,
    to_sorted_pandas,
    make_invoice_line,
)
from tillroll.operators.churn import features
from tillroll.operators.churn.lapses import find_lapses, aggregate_purchase_days
from tillroll.operators.churn.model import risk_band

CUTOFF = "2024-01-31 12:00"
LATEST = "2024-04-30 12:00"


def create_scores_df(spark, labels, scores):
    rows = [
        (n, int(label), float(score))
        for n, (label, score) in enumerate(zip(labels, scores))
    ]
    return spark.createDataFrame(
        rows, "customer_id bigint, churned int, churn_probability double"
    )


def test_feature_window_includes_cutoff(spark):
    lines = [
        make_invoice_line(CUTOFF, "2", quantity=3),
        make_invoice_line("2024-01-01 12:00", invoice_no=None, stock_code=None),
        make_invoice_line(
            "2024-01-01 11:59", invoice_no="2", stock_code="a", quantity=2
        ),
        make_invoice_line("2023-12-01", customer_id=2),
        make_invoice_line("2024-01-31 12:01", customer_id=2),
        make_invoice_line(LATEST, customer_id=3),
    ]
    result = to_sorted_pandas(
        features.build_churn_features(create_cleaned_df(spark, lines)), "customer_id"
    )
    assert list(result.churned) == [1, 0]
    assert list(result.loc[0, list(features.BEHAVIOUR_FEATURES)]) == [
        9,
        3,
        2,
        2,
        2,
        1,
        0,
        30,
        2,
    ]


def test_post_cutoff_lines_affect_only_label(spark):
    history = [
        make_invoice_line(f"2024-01-{n:02}", str(n), customer_id=n)
        for n in range(1, 12)
    ]
    without_repurchase, with_repurchase = (
        to_sorted_pandas(
            features.build_churn_features_at_cutoff(
                create_cleaned_df(spark, history + future_lines)
            ),
            "customer_id",
        )
        for future_lines in (
            [make_invoice_line(LATEST, customer_id=99)],
            [make_invoice_line(LATEST, "500", customer_id=2)],
        )
    )
    pd.testing.assert_frame_equal(
        without_repurchase.drop(columns="churned"),
        with_repurchase.drop(columns="churned"),
    )
    assert (without_repurchase.churned.sum(), with_repurchase.churned.sum()) == (11, 10)


def test_risk_bands_include_upper_bound(spark):
    bands_df = spark.range(1).select(
        *(risk_band(F.lit(p)) for p in (0.0, 0.3, 0.6, 0.61, 1.0))
    )
    assert list(bands_df.first()) == [None, "Low", "Medium", "High", "High"]


def test_gap_of_exactly_90_days_is_not_a_lapse(spark):
    lines = [
        make_invoice_line(CUTOFF),
        make_invoice_line(LATEST),
        make_invoice_line("2023-11-02 11:59"),
        make_invoice_line(CUTOFF, customer_id=2),
    ]
    purchase_days_df = aggregate_purchase_days(create_cleaned_df(spark, lines))
    lapses_df = find_lapses(purchase_days_df, datetime.fromisoformat(CUTOFF))
    assert collect_column(lapses_df, "returned_at", "customer_id") == [
        datetime.fromisoformat(CUTOFF),
        None,
    ]
