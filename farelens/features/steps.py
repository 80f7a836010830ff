"""Feature steps that need no lookup tables. A step is a DataFrame transform that adds columns."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import clock
from farelens.schema import DISTANCE, DROPOFF, FARE, PICKUP, PICKUP_ZONE, TARGET

Step = Callable[[DataFrame], DataFrame]

CALENDAR_FEATURES = """pickup_hour day_of_week is_weekend is_holiday is_rush_hour time_of_day_bucket pickup_hour_sin
    pickup_hour_cos""".split()


@dataclass(frozen=True)
class DeclaredStep:
    """A step with declared input (`needs`) and output (`adds`) columns. Raises ValueError on missing inputs."""

    needs: tuple[str, ...]
    adds: tuple[str, ...]
    derive: Step

    def __call__(self, trips: DataFrame) -> DataFrame:
        available_columns = {name.lower() for name in trips.columns}
        if missing_columns := [
            name for name in self.needs if name not in available_columns
        ]:
            raise ValueError(
                f"{self.derive.__name__} needs {', '.join(missing_columns)}, which no earlier step has added"
            )
        return self.derive(trips)


def step(needs: Sequence[str], adds: Iterable[str]) -> Callable[[Step], DeclaredStep]:
    return partial(DeclaredStep, tuple(needs), tuple(adds))


def apply_steps(trips: DataFrame, steps: Iterable[Step]) -> DataFrame:
    return reduce(lambda df, transform: transform(df), steps, trips)


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


@step(needs=["total_amount", "tip_amount"], adds=[TARGET])
def add_target(trips: DataFrame) -> DataFrame:
    return trips.withColumn(TARGET, F.expr(FARE))


@step(needs=[PICKUP], adds=CALENDAR_FEATURES)
def add_calendar(trips: DataFrame) -> DataFrame:
    """Add hour, weekday, calendar flags and a cyclical hour encoding.

    A null pickup time is treated as off-peak on a non-holiday weekday.
    """
    return trips.withColumns(
        {
            "pickup_hour": F.hour(PICKUP),
            "day_of_week": F.weekday(PICKUP),
            "is_weekend": _flag(clock.is_weekend(PICKUP)),
            "is_holiday": _flag(clock.is_holiday(PICKUP)),
            "is_rush_hour": _flag(clock.is_rush_hour(PICKUP)),
            "time_of_day_bucket": clock.time_of_day(PICKUP),
            "pickup_hour_sin": clock.encode_cyclical_hour(PICKUP, math.sin),
            "pickup_hour_cos": clock.encode_cyclical_hour(PICKUP, math.cos),
        }
    )


@step(needs=[PICKUP, DROPOFF], adds=["trip_duration_minutes"])
def add_duration(trips: DataFrame) -> DataFrame:
    """Add trip duration for analysis only. It is unknown at pickup, so no model feature set includes it."""
    return trips.withColumn(
        "trip_duration_minutes", clock.minutes_between(PICKUP, DROPOFF)
    )


@step(needs=[DISTANCE, PICKUP], adds=["distance_x_time_of_day"])
def add_distance_by_time_of_day(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "distance_x_time_of_day", F.col(DISTANCE) * clock.time_of_day(PICKUP)
    )


@step(needs=[PICKUP_ZONE, PICKUP], adds=["pickup_zone_x_hour"])
def add_zone_by_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "pickup_zone_x_hour", F.col(PICKUP_ZONE).cast("long") * F.hour(PICKUP)
    )


@step(needs=[DISTANCE, PICKUP], adds=["distance_x_rush_hour"])
def add_distance_in_rush_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "distance_x_rush_hour",
        F.when(clock.is_rush_hour(PICKUP), F.col(DISTANCE)).otherwise(0.0),
    )


OPTIONAL_STEPS = (
    add_duration,
    add_distance_by_time_of_day,
    add_zone_by_hour,
    add_distance_in_rush_hour,
)
