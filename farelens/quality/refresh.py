"""Incremental refresh of the cleaned training table, partitioned by month."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.quality.cleaning import (
    KEPT,
    RETAINED_COLUMNS,
    clean_for_training,
    get_cleaning_outcome,
)
from farelens.schema import FARE, FILE_MONTH, ROW_ID, TRIP_COLUMNS, to_ddl
from farelens.sources.tables import train_months
from farelens.workspace import Workspace

TABLE = "processed/clean_train_by_month"
SCHEMA = to_ddl(
    {name: TRIP_COLUMNS[name] for name in (ROW_ID, *RETAINED_COLUMNS, FILE_MONTH)}
    | {"delivery": "int"}
)


def apply_delivery(
    workspace: Workspace, raw_trips: DataFrame, delivery_id: int
) -> None:
    """Clean a delivery and overwrite only the partitions of the training months it contains.

    Partitions are fully replaced, so this is idempotent: a rerun or a retry after a failure adds no duplicates.
    """
    train_df = train_months(raw_trips)
    path = workspace.path(TABLE)
    has_clean_trips_by_month = dict(
        train_df.groupBy(FILE_MONTH)
        .agg(F.bool_or(get_cleaning_outcome() == KEPT))
        .collect()
    )
    if malformed_months := [
        month
        for month in has_clean_trips_by_month
        if not re.fullmatch(r"\d{4}-\d{2}", month)
    ]:
        raise ValueError(
            f"Delivery {delivery_id} has file months that are not YYYY-MM: {malformed_months}"
        )

    cleaned_df = clean_for_training(train_df, keep=[FILE_MONTH]).withColumn(
        "delivery", F.lit(delivery_id)
    )
    cleaned_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(FILE_MONTH).parquet(path)
    # Dynamic overwrite skips months whose trips were all rejected, so empty those partitions explicitly.
    for month in (
        month
        for month, has_clean_trips in has_clean_trips_by_month.items()
        if not has_clean_trips
    ):
        cleaned_df.drop(FILE_MONTH).limit(0).write.mode("overwrite").parquet(
            f"{path}/{FILE_MONTH}={month}"
        )


def read_cleaned_months(workspace: Workspace) -> DataFrame:
    return workspace.spark.read.schema(SCHEMA).parquet(workspace.path(TABLE))


def summarise_cleaned_months(workspace: Workspace) -> DataFrame:
    """Return the row count, total fare and source delivery ID of each stored month."""
    agg_exprs = (
        "count(*) AS n_rows",
        f"sum({FARE}) AS fare_sum",
        "max(delivery) AS delivery",
    )
    return (
        read_cleaned_months(workspace).groupBy(FILE_MONTH).agg(*map(F.expr, agg_exprs))
    )
