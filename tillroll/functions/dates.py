"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal; plain `lit` would apply the system time zone."""
    return F.lit(moment.isoformat() if moment else None).cast("timestamp_ntz")


def day_interval(days: Column | int) -> Column:
    """Return an interval of whole days."""
    return F.make_dt_interval(F.lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed days, floored: 23:00 to 01:00 the next day is 0, whereas `datediff` gives 1."""
    elapsed = end - start
    truncated = F.extract(F.lit("DAY"), elapsed)
    return (truncated - (elapsed < day_interval(truncated)).cast("int")).cast("bigint")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: Column) -> Column:
    """Return the Sunday of the Monday-to-Sunday week containing `day`."""
    return F.date_add(week_start(day), 6)


def week_label(day: Column) -> Column:
    """The day's week as text, like 2024-01-01/2024-01-07."""
    return F.concat_ws(
        "/", week_start(day).cast("string"), week_end(day).cast("string")
    )


def following_days(last_day: Column, horizon: int) -> Column:
    """Return an array of the `horizon` calendar days after `last_day`."""
    steps = F.array_repeat(F.lit(0), horizon)
    return F.transform(steps, lambda _, index: F.date_add(last_day, index + 1))


def day_name(day_of_week: Column) -> Column:
    """Return the name for a weekday number (Monday = 0)."""
    return F.get(F.lit(DAY_NAMES), day_of_week)


def month_name(month: Column) -> Column:
    """Return the abbreviated name for a month number (January = 1)."""
    return F.get(F.lit(MONTH_NAMES), month - 1)
