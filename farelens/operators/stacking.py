"""Helpers for unioning DataFrames so they can be processed in a single aggregation."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_tables(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in `label_col`."""
    return union_all(
        df.withColumn(label_col, F.lit(name)) for name, df in dfs_by_name.items()
    )
