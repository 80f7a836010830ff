"""Exact distributions: value counts, cumulative counts and interpolated percentiles.

Spark's built-in exact `percentile` collects all of a group's values in one task. Here a map-side aggregation first
reduces the data to one row per distinct value, and the cumulative counts are then computed across partitions.
Value count tables have a `value` column and a count column, `n` by default.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.ordering import with_running_totals


def value_counts(df: DataFrame, value_expr: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each value of a column or SQL expression per group, excluding null and NaN."""
    values_df = df.selectExpr(*keys, f"CAST({value_expr} AS DOUBLE) AS value")
    return (
        values_df.filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy(*keys, "value")
        .agg(F.expr("count(*) AS n"))
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows containing the keys, the column's `position` and its `value`."""
    values_sql = ", ".join(f"CAST(`{name}` AS DOUBLE)" for name in columns)
    return df.selectExpr(*keys, f"posexplode(array({values_sql})) AS (position, value)")


def replace_positions_with_names(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace `position` with the column name. Call this after aggregating to keep strings out of the hot path."""
    names_sql = ", ".join(map(repr, columns))
    return df.withColumn(output_col, F.expr(f"get(array({names_sql}), position)")).drop(
        "position"
    )


def count_column_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for multiple columns in one scan, with the column name in `feature`."""
    counts_df = value_counts(
        stack_columns(df, columns, keys), "value", [*keys, "position"]
    )
    return replace_positions_with_names(counts_df, columns, "feature")


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str] = (), weights: Sequence[str] = ("n",)
) -> DataFrame:
    """Add each group's running and total counts, ordered by value."""
    return with_running_totals(counts_df, keys, ["value"], weights)


def compute_distribution(
    df: DataFrame, value_expr: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative value counts of a column or SQL expression."""
    return with_cumulative_counts(value_counts(df, value_expr, keys), keys)


def mean(count: str = "n") -> Column:
    """Return an aggregate expression for the mean of `value`, weighted by the count column."""
    return F.expr(
        f"try_divide(sum(value * {count}) FILTER (WHERE {count} > 0), sum({count}))"
    )


def percentile(share: float, count: str = "n") -> Column:
    """Return an aggregate expression for the exact percentile over cumulative counts.

    Interpolates at position (n - 1) * share, kept as an integer ratio so floating-point error can't skip a value.
    """
    numerator, denominator = Fraction(share).limit_denominator().as_integer_ratio()
    position = f"({count}_total - 1) * {numerator}"
    lower = f"min(IF({count}_upto * {denominator} > {position}, value, NULL))"
    upper = f"min(IF(({count}_upto - 1) * {denominator} >= {position}, value, NULL))"
    fraction = (
        f"((max({count}_total) - 1) * {numerator} % {denominator} / {denominator})"
    )
    return F.expr(f"{lower} + nanvl(({upper} - {lower}) * {fraction}, 0)")
