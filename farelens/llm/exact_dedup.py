"""Exact deduplication using three-stage aggregation, so that no task has to process a whole duplicate group.

1. Each task partially aggregates the identical texts in its own input before the shuffle.
2. The partial results for each digest are merged per salt. A salt covers a fixed number of input partitions, so a
   larger input produces more salts rather than larger groups.
3. The per-salt candidates, one row each, are combined to select the group's representative.

The full content is part of the key at every stage. The digest only short-circuits comparisons, so a hash collision
never merges different texts. Member IDs stay in the stage 2 output and are not shuffled with the candidates.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.frames import (
    quoted_col,
    keep_group_representatives,
    row_identity,
    text_or_empty,
)

PARTITIONS_PER_SALT = 8


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _assign_duplicate_groups(
    docs: DataFrame,
    row_key: Column,
    content: Column,
    digest: Callable[[Column], Column],
    partitions_per_salt: int,
) -> DataFrame:
    """Return each row's key as `row` and its group's largest key as `leader`, with `group_size`, `kept`, `digest`."""
    salt = F.floor(F.spark_partition_id() / partitions_per_salt)
    keyed_docs = docs.select(
        row_key.alias("member"), content.alias("content"), salt.alias("salt")
    )
    # Derive the candidate and size from the member list, so both branches below reuse one aggregate and its shuffle.
    salted_groups = (
        keyed_docs.groupBy(digest(F.col("content")).alias("digest"), "salt", "content")
        .agg(F.sort_array(F.collect_list("member"), asc=False).alias("members"))
        .withColumn(
            "winner", F.struct(F.get("members", 0).alias("leader"), "salt", "digest")
        )
    )
    content_window = Window.partitionBy("digest", "content")
    groups = salted_groups.select(
        "digest", "content", "winner", F.size("members").alias("size")
    ).select(
        F.col("winner").alias("entrant"),
        F.max("winner").over(content_window).alias("keeper"),
        F.sum("size").over(content_window).alias("group_size"),
    )
    is_representative = (F.col("winner") == F.col("keeper")) & (F.col("place") == 0)
    return (
        salted_groups.select("winner", "members")
        .join(groups.hint("merge"), F.col("winner") == F.col("entrant"))
        .select(
            "winner",
            "keeper",
            "group_size",
            F.posexplode_outer("members").alias("place", "row"),
        )
        .select(
            "row",
            "keeper.leader",
            "group_size",
            is_representative.alias("kept"),
            "winner.digest",
        )
    )


def exact_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    partitions_per_salt: int = PARTITIONS_PER_SALT,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `digest` for every input row.

    Among rows with the same normalised text, the one with the largest ID is kept. Null text is treated as empty,
    and null IDs rank lowest. Identical rows all count towards `group_size`, but only one is kept. Empty input
    produces an empty result. Other columns are ignored.
    """
    row_key = F.struct(quoted_col(key).alias("id"))
    return _assign_duplicate_groups(
        docs, row_key, normalise(text_or_empty(text)), digest, partitions_per_salt
    ).selectExpr(
        "row.id AS doc_id", "leader.id AS keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
    partitions_per_salt: int = PARTITIONS_PER_SALT,
) -> DataFrame:
    """Deduplicate documents, returning the rows that `exact_duplicate_groups` keeps with all columns unchanged.

    Ties on the largest ID are broken by row content, so the result is deterministic.
    """
    row_key = row_identity(key, text)
    groups = _assign_duplicate_groups(
        docs, row_key, normalise(text_or_empty(text)), sha256, partitions_per_salt
    )
    return keep_group_representatives(docs, row_key, groups)
