"""Consistent missing-value handling: NaN and placeholder strings in lookup tables are treated as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOAT_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Placeholders for missing values in the zone lookup, and the label displayed instead.
MISSING_TEXTS = ("", "N/A")
UNKNOWN = "Unknown"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{col_name}`, CAST(NULL AS {dtype})) AS `{col_name}`"
                if dtype in FLOAT_TYPES
                else f"`{col_name}`"
            )
            for col_name, dtype in df.dtypes
        )
    )


def text_or_null(col_name: str) -> Column:
    text = F.col(col_name)
    return F.when(~text.isin(*MISSING_TEXTS), text)


def text_or_unknown(col_name: str) -> Column:
    return F.coalesce(text_or_null(col_name), F.lit(UNKNOWN))
