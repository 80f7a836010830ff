"""Matching the log of released models' predictions with the trips they were made for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.errors import absolute_error
from farelens.schema import FARE, ROW_ID

CHAMPION = "champion"


def latest_predictions(
    predictions: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Per trip and model, or for one model, the latest usable prediction; on equal times the largest.

    This is an aggregate, not a window, so copies of a log row collapse before the shuffle.
    """
    usable = predictions.filter("predicted IS NOT NULL AND NOT isnan(predicted)")
    if model_name is not None:
        usable = usable.filter(F.col("model_name") == model_name)
    keys = [ROW_ID, "model_name"] if model_name is None else [ROW_ID]
    return (
        usable.groupBy(*keys)
        .agg(F.expr("max(struct(scored_at, predicted)) AS latest"))
        .select(*keys, "latest.*")
    )


def with_actual(trips: DataFrame) -> DataFrame:
    """The trips whose fare is known, with it as `actual`. Refunds and outliers stay."""
    return trips.withColumn("actual", F.expr(FARE)).filter(
        "actual IS NOT NULL AND NOT isnan(actual)"
    )


def logged_errors(
    trips: DataFrame, predictions: DataFrame, model_name: str | None = None
) -> DataFrame:
    """The scored trips with `actual`, `predicted` and `abs_error`: once per model, or for one model."""
    matched = with_actual(trips).join(
        latest_predictions(predictions, model_name), ROW_ID
    )
    return matched.withColumn("abs_error", absolute_error())


def filter_to_trip_id_range(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """The part of the log that can match these trips. Ids rise month by month, so its scan skips the other months."""
    low, high = trips.agg(F.min(ROW_ID), F.max(ROW_ID)).first()
    return predictions.filter(F.col(ROW_ID).between(F.lit(low), F.lit(high)))
