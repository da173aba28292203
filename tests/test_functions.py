import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions import dates, numbers


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_rounds_half_to_even_despite_float_error(spark):
    values = [0.5, 1.5, 2.5, -2.5, 2.5 + 1e-10, 3.5 - 1e-10, 2.5 + 1e-6]
    rounded = evaluate_expressions(
        spark, *(numbers.round_to_units(F.lit(value)) for value in values)
    )
    assert rounded == [0, 2, 2, -2, 2, 4, 3]
    rounded_to_cents = [
        numbers.round_half_even(F.lit(value), 2) for value in (1.015, 1.025, 123456.785)
    ]
    assert evaluate_expressions(spark, *rounded_to_cents) == [1.02, 1.02, 123456.78]


def test_floor_share_avoids_float_error(spark):
    assert math.floor(0.7 * 90) == 62
    assert evaluate_expressions(
        spark, numbers.floor_share(F.lit(90).cast("bigint"), 0.7)
    ) == [63]


def test_sample_stddev_preserves_precision_for_large_values(spark):
    quantity = F.col("id") + 10**12
    stddev = numbers.sample_stddev(
        F.count("*"), F.sum(quantity), F.sum(numbers.squared(quantity))
    )
    assert spark.range(3).agg(stddev).first()[0] == 1.0
    assert spark.range(1).agg(stddev).first()[0] == 0.0


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2024-01-01 23:00", "2024-01-02 01:00", 0),
        ("2024-03-09 12:00", "2024-03-10 12:00", 1),
        ("2024-01-02 01:00", "2024-01-01 23:00", -1),
        ("2024-01-03 01:00", "2024-01-01 01:00", -2),
    ],
)
def test_elapsed_days_are_floored(spark, start, end, days):
    timestamps = [
        dates.timestamp_literal(datetime.fromisoformat(text)) for text in (start, end)
    ]
    assert evaluate_expressions(spark, dates.elapsed_days(*timestamps)) == [days]


def test_weeks_run_from_monday_to_sunday(spark):
    labels = [dates.week_label(F.lit(date(2024, 1, day))) for day in (1, 7, 8)]
    assert evaluate_expressions(spark, *labels) == ["2024-01-01/2024-01-07"] * 2 + [
        "2024-01-08/2024-01-14"
    ]
