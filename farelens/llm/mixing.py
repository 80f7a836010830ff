"""Temperature sampling: determine how often, and in what order, a training run reads each source's documents.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the natural distribution
and 0 weights all sources equally. Each source's token budget is filled with blocks of its documents, in a new random
order every epoch. Blocks are interleaved across sources so that the mix stays roughly constant throughout the run.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.frames import join_lookup, quoted_col, row_identity, temp_column_name
from farelens.llm.tokens.encoding import count_tokens
from farelens.operators.ordering import with_rank, with_running_totals
from farelens.scratch import scratch_table

_BISECTIONS = 60


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the training data mixture.

    The largest exponent whose weights reach `target_entropy` bits is used. If that is unset, `flattening`
    interpolates the target between the entropies of the natural and uniform distributions. The repetition limit
    takes precedence: the exponent is bounded below so that no source is read more than `max_epochs` times. `budget`
    is the run's total token count and defaults to the corpus size.
    """

    target_entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 42


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to `wanted` that satisfies a monotonic predicate, or `safe` if there is none."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTIONS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, mixture: MixtureConfig
) -> float:
    """Choose the sampling exponent for a corpus with `n_sources[i]` sources of `sizes[i]` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -n_sources @ (
            compute_weights(exponent) * np.log2(compute_weights(exponent))
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= mixture.max_epochs

    if budget > mixture.max_epochs * (n_sources @ sizes):
        raise ValueError(
            f"{budget} tokens would take over {mixture.max_epochs} epochs of the whole corpus"
        )
    target = mixture.target_entropy
    if target is None:
        target = compute_entropy(1.0) + mixture.flattening * (
            math.log2(n_sources.sum()) - compute_entropy(1.0)
        )
    target_exponent = _bisect(
        lambda exponent: compute_entropy(exponent) >= target, safe=0.0, wanted=1.0
    )
    return max(target_exponent, _bisect(is_within_epoch_limit, safe=1.0, wanted=0.0))


def _allocate_budgets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    # Safe to collect: T tokens allow fewer than sqrt(2 * T) distinct sizes, regardless of the number of sources.
    sizes, n_sources = (
        np.array(values, float)
        for values in sources.groupBy("size").count().toArrow().columns
    )
    budget = round(n_sources @ sizes) if mixture.budget is None else mixture.budget
    exponent = choose_exponent(sizes, n_sources, budget, mixture) if len(sizes) else 1.0
    weight = F.pow("size", exponent) / float(n_sources @ sizes**exponent)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
            "n_blocks": F.ceil(F.col("size") / mixture.block_tokens),
        }
    )


def _schedule_blocks(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read, with its `step` in the run and the source budget remaining before it (`room`)."""
    block_epochs = join_lookup(
        blocks, sources.filter("budget > 0"), "origin", "block"
    ).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("int((budget - 1) DIV size)")))
    )
    sort_keys = ["epoch", F.xxhash64(F.lit(seed), "epoch", "block"), "block"]
    tokens_before = F.col("tokens_upto") - F.col("tokens")
    within_budget = (
        with_running_totals(block_epochs, ["origin"], sort_keys, ["tokens"])
        .withColumn("room", F.col("budget") - tokens_before)
        .filter("room > 0")
        .withColumn(
            "progress",
            (tokens_before + F.least("tokens", "room") / 2) / F.col("budget"),
        )
        .select("block", "epoch", "room", "progress", "weight", "exponent")
    )
    return with_rank(within_budget, [], ["progress", "block"], "step").withColumn(
        "step", F.col("step") - 1
    )


def plan_mixture(
    token_counts: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Build a sampling plan with one row per document read. Sort by `step`, then `slot`, to get the training order.

    The other columns are `doc_id`, `source`, `n_tokens`, `epoch`, the source's `weight` and the `exponent`. Each
    source meets its budget to within half a document, and its documents' read counts differ by at most one.

    Null sources and ids are treated as ordinary values. Token counts that are null or below 1 are treated as 1. Rows
    with the same id and source are merged into one document and their tokens summed. Ties are broken by seeded
    hashes, so the plan does not depend on partitioning. Empty input returns no rows, and other columns are ignored.
    Raises ValueError if the budget exceeds `max_epochs` passes over the corpus.
    """
    # Wrap the source in a struct to make the join key null-safe.
    normalised = token_counts.select(
        quoted_col(key).alias("doc_id"),
        F.struct(quoted_col(source).alias("source")).alias("origin"),
        F.greatest(quoted_col(tokens).cast("bigint"), F.lit(1)).alias("n_tokens"),
    )
    documents = scratch_table(
        normalised.groupBy("doc_id", "origin").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sources = _allocate_budgets(
        scratch_table(documents.groupBy("origin").agg(F.sum("n_tokens").alias("size"))),
        mixture,
    )

    block_index = F.pmod(F.xxhash64(F.lit(mixture.seed), "doc_id"), "n_blocks").alias(
        "number"
    )
    assignments = join_lookup(
        documents, sources.select("origin", "n_blocks"), "origin", "doc_id"
    )
    assignments = assignments.withColumn("block", F.struct("origin", block_index))
    blocks = assignments.groupBy("origin", "block").agg(
        F.sum("n_tokens").alias("tokens")
    )

    sort_hash = F.xxhash64("epoch", F.lit(mixture.seed), "doc_id")
    block_window = Window.partitionBy("block", "epoch").orderBy(sort_hash, "doc_id")
    midpoint = F.sum("n_tokens").over(block_window) - F.col("n_tokens") / 2
    return (
        assignments.join(
            _schedule_blocks(scratch_table(blocks), sources, mixture.seed), "block"
        )
        .withColumns(
            {"slot": F.row_number().over(block_window) - 1, "midpoint": midpoint}
        )
        .filter("midpoint <= room")
        .select(
            "doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "step",
            "slot",
            "weight",
            "exponent",
        )
    )


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    order: str | None = None,
    plan_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens and resample `docs`, returning each row unchanged once per read scheduled by `plan_mixture`.

    `order` names a column to add or replace with a sort key for the training order. `plan_dir` is a new directory
    to write the plan to. Null text counts as one token. Duplicate rows are scheduled together.
    """
    row_key = row_identity(key, text).alias("doc_id")
    source_col = quoted_col(source).alias("source")
    plan = plan_mixture(
        count_tokens(docs, [row_key, source_col], text, tokenizer_path), mixture
    )
    if plan_dir:
        plan = scratch_table(plan)
        plan.withColumn("doc_id", F.col("doc_id.id")).write.parquet(plan_dir)
    join_key = temp_column_name("wanted")
    sort_key = temp_column_name("place")
    schedule = plan.select(
        F.struct("doc_id", "source").alias(join_key),
        F.struct("step", "slot").alias(sort_key),
    )
    # Use a shuffle hash join built on the narrow plan rows to avoid sorting the texts.
    mixed = docs.join(
        schedule.hint("shuffle_hash"), F.struct(row_key, source_col) == F.col(join_key)
    )
    return (mixed.withColumn(order, F.col(sort_key)) if order else mixed).drop(
        join_key, sort_key
    )
