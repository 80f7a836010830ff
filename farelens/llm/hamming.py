"""Find all pairs of 64-bit fingerprints within a small Hamming distance, using multi-index hashing.

Two fingerprints within distance k are within k // 2 in at least one of their halves (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each half is therefore used as a hash table key.
Each fingerprint probes the tables with the small Hamming ball around its corresponding half, and candidates are
verified on all 64 bits.

Oversized buckets are never compared pairwise. Their fingerprints share the half used as the key, so they are
re-indexed on the two halves of the remaining bits, and probes continue with their remaining distance budget. Three
levels leave 8 free bits, or 256 distinct fingerprints. No pair is missed, and no probe is compared with more than
`bucket_size` rows.
"""

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.frames import semi_join, anti_join
from farelens.scratch import scratch_table

BUCKET_SIZE = 256

_SEGMENT_BITS = (32, 16, 8)


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit XOR masks with at most `radius` bits set."""
    bit_positions = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_positions], np.int64)


def _split_segments(df: DataFrame, width: int) -> DataFrame:
    """Halve the bit range at offset `free` and emit each row twice, with one half as `segment` and the other `free`."""
    other_cols = [name for name in df.columns if name != "free"]
    return df.selectExpr(
        *other_cols,
        f"stack(2, free, free + {width}, free + {width}, free) AS (free, segment)",
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe's `target` over the segment's Hamming ball, within its remaining distance budget."""
    return (
        _split_segments(probes, width)
        .withColumn(
            "flips", F.explode(F.lit(_hamming_ball_masks(width, max_distance // 2)))
        )
        .filter(f"bit_count(origin ^ target) + 2 * bit_count(flips) <= {max_distance}")
        .selectExpr("origin", "target ^ shiftleft(flips, segment) AS target", "free")
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all (`low`, `high`) pairs within `max_distance` bits in a materialised column of distinct fingerprints."""
    entries = fingerprints.toDF("target").withColumn("free", F.lit(0))
    probes, match_dfs = entries.withColumn("origin", F.col("target")), []
    for width in _SEGMENT_BITS:
        entries, probes = _split_segments(entries, width).drop(
            "segment"
        ), _expand_probes(probes, width, max_distance)
        if width == _SEGMENT_BITS[0]:
            # Pairs are symmetric, so only probe from the side with the larger segment value.
            probes = probes.filter("target <= origin")
        fixed = F.expr(f"target & ~shiftleft({(1 << width) - 1}L, free)").alias("fixed")
        bucket_key = F.struct("free", fixed)
        oversized_buckets = (
            entries.groupBy("free", fixed).count().filter(F.col("count") > bucket_size)
        )
        hot_keys = scratch_table(
            oversized_buckets.select(F.struct("free", "fixed").alias("key"))
        )
        is_last_level = width == _SEGMENT_BITS[-1] or hot_keys.count() == 0

        index_df, probe_df = (
            df if is_last_level else anti_join(df, bucket_key, hot_keys)
            for df in (entries, probes)
        )
        joined = probe_df.select("free", fixed, "origin").join(
            index_df.select("free", fixed, "target"), ["free", "fixed"]
        )
        match_dfs.append(
            joined.filter(f"bit_count(origin ^ target) BETWEEN 1 AND {max_distance}")
        )
        if is_last_level:
            break
        entries, probes = (
            scratch_table(semi_join(df, bucket_key, hot_keys))
            for df in (entries, probes)
        )
    pairs = reduce(DataFrame.union, match_dfs)
    return pairs.selectExpr(
        "least(origin, target) AS low", "greatest(origin, target) AS high"
    ).distinct()
