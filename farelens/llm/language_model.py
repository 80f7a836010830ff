"""Naive Bayes language classifier over the byte trigrams of a text's words."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.numeric import uniform_draw
from farelens.llm.batches import (
    SLICE_BYTES,
    Batches,
    normalise_texts,
    map_batches,
    slice_batches,
    sanitize_text,
)
from farelens.llm.frames import quoted_col
from farelens.operators.ordering import top_per_group
from farelens.scratch import scratch_table
from farelens.session import create_local_df

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256
SEED = 42

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass spread uniformly to cover trigrams unseen in training.
_SMOOTHING = 0.01
# Each byte appears in three trigrams, which naive Bayes would otherwise count as independent observations.
_TRIGRAM_OVERLAP = 3
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as "en-GB", or null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]{2,8})(?![a-z])", 1),
        F.lit(""),
    )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each non-space byte, and the trigram count per text."""
    normalised = [text.translate(_DIGITS_TO_SPACES) for text in normalise_texts(texts)]
    data = np.frombuffer(b" ".join([b"", *normalised, b" "]), np.uint8)
    buckets = []
    for start in range(0, len(data) - 2, SLICE_BYTES):
        chunk = data[start : start + SLICE_BYTES + 2].astype(np.uint32)
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[
            chunk[1:-1] != ord(" ")
        ]
        buckets.append(
            (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.uint16)
        )
    return np.concatenate(buckets), np.array(
        [len(text) - text.count(b" ") for text in normalised], np.int64
    )


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities per language.

    The last language is UNDETERMINED. Its distribution is uniform, so it scores highest when no other language fits.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of likelihoods per text, normalised to sum to 1, and the trigram count per text."""
        buckets, counts = _trigram_buckets(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        has_letters = counts > 0
        offsets = (np.cumsum(counts) - counts)[has_letters]
        for language_index, log_probs in enumerate(self.log_probabilities):
            scores[has_letters, language_index] = (
                np.add.reduceat(log_probs[buckets], offsets) / _TRIGRAM_OVERLAP
            )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True), counts


def _count_trigrams(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        buckets, counts = _trigram_buckets(batch["text"])
        flat_indices = (
            np.repeat(batch["place"].to_numpy().astype(np.int64), counts) * _BUCKETS
            + buckets
        )
        yield pa.record_batch(
            list(np.unique(flat_indices, return_counts=True)), names=["cell", "n"]
        )


def _sampling_thresholds(draws: DataFrame, sample_size: int) -> dict[str, float]:
    """Return each language's `draw` threshold that selects at most `sample_size` distinct texts, sorted by language."""
    n_texts = dict(
        draws.groupBy("language")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(n_texts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name over {MAX_LANGUAGES} languages")
    # Pre-filter so that only about twice the sample size is ranked, however many texts a language has.
    fractions = [
        (language, 2 * sample_size / count) for language, count in n_texts.items()
    ]
    fractions_df = F.broadcast(
        create_local_df(draws.sparkSession, fractions, "language string, share double")
    )
    candidates = draws.join(fractions_df, "language").filter("draw < share").distinct()
    sampled = top_per_group(candidates, ["language"], ["draw"], sample_size, "rank")
    return dict(sorted(sampled.groupBy("language").max("draw").collect()))


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on at most `texts_per_language` distinct, untruncated texts per label, sampled by hash.

    Rows without text or a language tag are skipped. If no rows remain, the model contains only UNDETERMINED.
    """
    rows = labelled.select(
        language_code(quoted_col(label)).alias("language"),
        sanitize_text(text).alias("text"),
    )
    rows = rows.filter((F.col("language") != UNDETERMINED) & (F.col("text") != ""))
    rows = rows.withColumn("draw", uniform_draw(SEED, "text"))
    # Compute thresholds without the text column so that only sampled texts are shuffled.
    thresholds = _sampling_thresholds(
        scratch_table(rows.select("language", "draw")), texts_per_language
    )

    counts = np.zeros((len(thresholds) + 1, _BUCKETS))
    if thresholds:
        language_index = (
            F.array_position(F.lit(list(thresholds)), F.col("language")) - 1
        ).cast("int")
        threshold = F.get(F.lit(np.array(list(thresholds.values()))), language_index)
        sample = rows.filter(F.col("draw") <= threshold).withColumn(
            "place", language_index
        )
        partial_counts = map_batches(
            sample.select("place", "text").distinct(),
            _count_trigrams,
            "cell bigint, n bigint",
        )
        flat_indices, totals = (
            partial_counts.groupBy("cell").agg(F.sum("n")).toArrow().columns
        )
        counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / _BUCKETS
    ).astype(np.float32)
    log_probabilities[-1] = -math.log(_BUCKETS)
    return LanguageModel((*thresholds, UNDETERMINED), log_probabilities)
