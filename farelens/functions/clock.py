"""Calendar expressions for wall-clock timestamps, all independent of the session time zone."""

import math
from calendar import MONDAY, SATURDAY, THURSDAY
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
OVERNIGHT, OFF_PEAK, RUSH_HOUR = 0, 1, 2

# Fixed-date US federal holidays, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# Floating US federal holidays, as (month, weekday, earliest possible day of the month).
WEEKDAY_HOLIDAYS = (
    (1, MONDAY, 15),
    (2, MONDAY, 15),
    (5, MONDAY, 25),
    (9, MONDAY, 1),
    (10, MONDAY, 8),
    (11, THURSDAY, 22),
)


def day_name(timestamp_col: str) -> Column:
    return F.expr(f"get(array{DAY_NAMES}, weekday({timestamp_col}))")


def is_weekend(timestamp_col: str) -> Column:
    return F.expr(f"weekday({timestamp_col}) >= {SATURDAY:d}")


def is_holiday(timestamp_col: str) -> Column:
    """Flag US federal holidays in any year, using the actual date rather than the observed date.

    Month, day and weekday are encoded as one integer, MMDDW, so that each row needs a single set lookup.
    """
    days = [
        (month, day, weekday) for month, day in FIXED_HOLIDAYS for weekday in range(7)
    ]
    days += [
        (month, day, weekday)
        for month, weekday, first in WEEKDAY_HOLIDAYS
        for day in range(first, first + 7)
    ]
    codes = tuple(month * 1000 + day * 10 + weekday for month, day, weekday in days)
    return F.expr(
        f"month({timestamp_col}) * 1000 + day({timestamp_col}) * 10 + weekday({timestamp_col}) IN {codes}"
    )


def is_rush_hour(timestamp_col: str) -> Column:
    """Flag the morning and evening rush hours on any day of the week."""
    return F.expr(f"hour({timestamp_col}) IN (7, 8, 9, 16, 17, 18, 19)")


def time_of_day(timestamp_col: str) -> Column:
    """Return OVERNIGHT before 06:00, RUSH_HOUR during rush hour, and OFF_PEAK otherwise, including for nulls."""
    return (
        F.when(F.hour(timestamp_col) < 6, OVERNIGHT)
        .when(is_rush_hour(timestamp_col), RUSH_HOUR)
        .otherwise(OFF_PEAK)
    )


def in_night_tariff(timestamp_col: str) -> Column:
    return F.expr(f"hour({timestamp_col}) NOT IN {tuple(range(6, 20))}")


def in_peak_tariff(timestamp_col: str) -> Column:
    return F.expr(
        f"hour({timestamp_col}) IN (16, 17, 18, 19) AND weekday({timestamp_col}) < {SATURDAY:d}"
    )


def encode_cyclical_hour(
    timestamp_col: str, trig_func: Callable[[float], float]
) -> Column:
    """Encode the hour as a sine or cosine, rounded to 12 decimals so that symmetric hours get equal values."""
    values = (round(trig_func(2 * math.pi * hour / 24), 12) + 0.0 for hour in range(24))
    return F.expr(
        f"get(array({', '.join(f'{value!r}D' for value in values)}), hour({timestamp_col}))"
    )


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock difference in fractional minutes, ignoring daylight saving time."""
    return F.expr(
        f"CAST(CAST({end_col} - {start_col} AS DECIMAL(18, 6)) AS DOUBLE) / 60"
    )
