"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelens.llm.batches import as_bytes, map_texts
from farelens.llm.components import connected_components
from farelens.llm.frames import join_lookup, keep_group_representatives, row_identity
from farelens.llm.hamming import find_hamming_pairs
from farelens.scratch import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer, with the bits that are set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hashes := [
        xxh64_intdigest(shingle, SEED)
        for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> list[list[int]]:
    return [[fingerprint(text, shingle_words) for text in as_bytes(texts)]]


def _assign_duplicate_groups(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's identity (`row`), fingerprint (`bits`), group representative (`leader`) and `group_size`."""
    hash_batch = partial(_fingerprint_batch, shingle_words=shingle_words)
    doc_hashes = scratch_table(
        map_texts(
            docs,
            [row_identity(key, text).alias("row")],
            text,
            "bits bigint",
            hash_batch,
        )
    )
    # Deduplicate with map-side aggregation so the pair search sees each fingerprint only once.
    first_row = F.min(F.struct(F.col("row.id").isNull().alias("unnamed"), "row")).alias(
        "first"
    )
    distinct_hashes = scratch_table(
        doc_hashes.groupBy("bits").agg(first_row, F.count("*").alias("size"))
    )

    components = connected_components(
        find_hamming_pairs(distinct_hashes.select("bits"), max_distance)
    )
    members = join_lookup(
        distinct_hashes, components.toDF("bits", "root"), "bits", "bits"
    )
    members = scratch_table(members.withColumn("root", F.coalesce("root", "bits")))
    groups = members.groupBy("root").agg(
        F.min("first").row.alias("leader"), F.sum("size").alias("group_size")
    )
    # A singleton is its own representative, so only groups with duplicates need a lookup.
    duplicates = join_lookup(
        members, groups.filter("group_size > 1"), "root", "bits"
    ).filter("group_size > 1")
    return join_lookup(
        doc_hashes, duplicates.select("bits", "leader", "group_size"), "bits", "row"
    ).selectExpr(
        "row",
        "bits",
        "coalesce(leader, row) AS leader",
        "coalesce(group_size, 1) AS group_size",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `group_size` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest ID in the
    connected component. Null, empty and blank texts have a fingerprint of zero and are linked like any other.
    Duplicate rows are preserved. `component_id` is null only if every ID in the group is null. Empty input returns
    no rows, and other columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, key, text, shingle_words, max_distance
    ).select(
        F.col("row.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID in each group from `find_near_duplicate_groups`, with all its columns.

    Ties on the ID are broken by content, so the result is deterministic.
    """
    return keep_group_representatives(
        docs,
        row_identity(key, text),
        _assign_duplicate_groups(docs, key, text, shingle_words, max_distance),
    )
