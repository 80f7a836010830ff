"""Row keys and skew-resistant joins shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators import joins
from farelens.scratch import scratch_table


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + col_name.replace("`", "``") + "`")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(quoted_col(col_name).cast("string"), F.lit(""))


def row_identity(id_col: str, text_col: str) -> Column:
    """Build a compact join key that identifies a document even if its ID is null or shared with another text."""
    return F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def temp_column_name(purpose: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def _stored(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise a narrow DataFrame, returning it and whether its row count is small enough to broadcast."""
    materialised = scratch_table(df)
    return materialised, materialised.count() <= joins.BROADCAST_ROWS


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join a possibly skewed DataFrame to a narrow lookup table with one row per key.

    The lookup is broadcast if its row count is small enough. Otherwise the join is salted using the `salt_by` column.
    """
    materialised, can_broadcast = _stored(lookup_df)
    if can_broadcast:
        return df.join(F.broadcast(materialised), join_key, "left")
    return joins.salted_left_join(df, materialised, [join_key], salt_by)


def _filter_by_keys(
    df: DataFrame, row_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    key_col = temp_column_name("listed")
    materialised, can_broadcast = _stored(keys_df.toDF(key_col))
    return df.join(
        F.broadcast(materialised) if can_broadcast else materialised,
        row_key == F.col(key_col),
        how,
    )


def anti_join(df: DataFrame, row_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is not in the single-column `keys_df`, which is broadcast if small to avoid a shuffle."""
    return _filter_by_keys(df, row_key, keys_df, "left_anti")


def semi_join(df: DataFrame, row_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in the single-column `keys_df`. This is the complement of `anti_join`."""
    return _filter_by_keys(df, row_key, keys_df, "left_semi")


def keep_group_representatives(
    df: DataFrame, row_key: Column, groups: DataFrame
) -> DataFrame:
    """Keep one full row per group, given each row's key (`row`), representative's key (`leader`) and `group_size`.

    If several rows share the representative's key, the remaining columns break the tie.
    """
    key_counts = scratch_table(
        groups.filter("group_size > 1")
        .groupBy("row", F.expr("row = leader AS leads"))
        .count()
    )
    unique_df = anti_join(
        df, row_key, key_counts.filter("NOT leads OR count > 1").select("row")
    )
    tied_keys = key_counts.filter("leads AND count > 1").select("row")
    if tied_keys.count() == 0:
        return unique_df
    ties = semi_join(df, row_key, tied_keys).select(
        row_key.alias("row"), F.struct("*").alias("whole")
    )
    return unique_df.union(
        ties.groupBy("row")
        .agg(F.min_by("whole", F.to_json("whole")).alias("one"))
        .select("one.*")
    )
