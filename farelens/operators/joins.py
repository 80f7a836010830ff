"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.scratch import checkpoint
from farelens.session import create_local_df

BROADCAST_ROWS = 100_000
SALT_BUCKETS = 1024


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast if it has at most BROADCAST_ROWS rows.

    Larger tables are checkpointed for a shuffle join, where adaptive query execution splits skewed partitions.
    """
    head_rows = lookup_df.take(BROADCAST_ROWS + 1)
    if len(head_rows) > BROADCAST_ROWS:
        return checkpoint(lookup_df)
    return F.broadcast(
        create_local_df(lookup_df.sparkSession, head_rows, lookup_df.schema)
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, prefix: str
) -> DataFrame:
    """Left join a lookup table, matching `key` to its first column and prefixing its remaining columns."""
    prefixed_df = lookup_df.toDF(
        "_key", *(f"{prefix}_{name}" for name in lookup_df.columns[1:])
    )
    return df.join(prefixed_df, key == F.col("_key"), "left").drop("_key")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], id_col: str
) -> DataFrame:
    """Left join a large lookup table with one row per key, salting the join keys with a hash of `id_col`.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead. `df`
    is read twice and should be materialized.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(SALT_BUCKETS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")
