"""Benchmark decontamination: find documents that contain a benchmark's test items.

Items are indexed in size-limited blocks. Each block takes one pass over the documents, which are never shuffled.
See the `containment` module for the search algorithm.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import (
    Batches,
    normalise_texts,
    map_batches,
    slice_batches,
    sanitize_text,
)
from farelens.llm.containment import ContainmentIndex
from farelens.llm.frames import join_lookup, row_identity, anti_join
from farelens.operators.ordering import with_running_totals
from farelens.scratch import scratch_table

# Index overhead of one item's signature, in equivalent bytes of text.
_SIGNATURE_BYTES = 256
_MATCHES_PER_BATCH = 100_000


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlap between documents and benchmark items.

    A document matches an item if it contains at least a `threshold` fraction of the item's distinct shingles of
    `shingle_words` words. Words are case-insensitive runs of letters and digits. The false negative rate is below
    `miss_probability` at the threshold, and lower for higher containment. Each index block holds at most
    `block_bytes` plus one item.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"Not a usable overlap: {self}")


def _search_block(
    texts: DataFrame, block: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    items = block.select("item_id", "text").toArrow()
    index = ContainmentIndex(
        normalise_texts(items["text"]),
        overlap.shingle_words,
        overlap.threshold,
        overlap.miss_probability,
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )
    schema = (
        texts.select("row")
        .schema.add(block.schema["item_id"])
        .add("n_shared", "long")
        .add("n_shingles", "long")
    )

    def search_batches(batches: Batches) -> Batches:
        block_index, item_ids = broadcast_index.value
        for batch in slice_batches(batches):
            for match_batch in batched(
                block_index.search(normalise_texts(batch["text"])), _MATCHES_PER_BATCH
            ):
                row_idx, item_idx, *counts = np.array(match_batch, np.int64).T
                yield pa.record_batch(
                    [batch["row"].take(row_idx), item_ids.take(item_idx), *counts],
                    names=schema.names,
                )

    matches = scratch_table(map_batches(texts, search_batches, schema))
    broadcast_index.destroy()
    return matches


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, key: str, text: str, overlap: OverlapConfig
) -> DataFrame:
    texts = docs.select(
        row_identity(key, text).alias("row"), sanitize_text(text).alias("text")
    )
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    sized_items = items.withColumn(
        "weight", F.octet_length("text").cast("bigint") + _SIGNATURE_BYTES
    )
    block_items = with_running_totals(
        sized_items, [], ["item_id", "text"], ["weight"]
    ).withColumn("block", F.expr(f"(weight_upto - weight) DIV {overlap.block_bytes}"))
    block_ids = [
        row.block for row in block_items.select("block").distinct().collect()
    ] or [0]
    dfs = [
        _search_block(texts, block_items.filter(F.col("block") == block_id), overlap)
        for block_id in block_ids
    ]
    return (
        reduce(DataFrame.union, dfs)
        .distinct()
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return one row per match: `doc_id`, `item_id`, `n_shared`, the item's `n_shingles` and their ratio `containment`.

    `benchmark` must have `item_id` and `text` columns. On either side, null texts and texts without words never
    match. An item shorter than one shingle matches only a document with exactly the same words. Null IDs are
    preserved. The result is empty if either input is empty. Other columns are ignored.
    """
    matches = _find_matches(docs, benchmark, key, text, overlap)
    return matches.select(F.col("row.id").alias("doc_id"), *matches.columns[1:])


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the match count `n_items` for every input row, including duplicates.

    Matches are defined as in `find_benchmark_matches`. `item_id` and `containment` describe the match with the
    highest containment, with ties broken by smallest ID. Both are null for uncontaminated documents.
    """
    best_item = F.min(
        F.struct((-F.col("containment")).alias("rank"), "item_id")
    ).item_id.alias("item_id")
    by_document = _find_matches(docs, benchmark, key, text, overlap).groupBy("row")
    match_stats = by_document.agg(
        F.count("*").alias("n_items"),
        best_item,
        F.max("containment").alias("containment"),
    )
    return join_lookup(
        docs.select(row_identity(key, text).alias("row")), match_stats, "row", "row"
    ).selectExpr(
        "row.id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop documents that match a benchmark item. Other rows, including duplicates, are returned unchanged."""
    matches = _find_matches(docs, benchmark, key, text, overlap)
    return anti_join(docs, row_identity(key, text), matches.select("row").distinct())
