"""Language identification that combines text likelihoods with the declared language and a per-host prior.

    P(language | all)  ~  P(text | language) * P(declared language | language) * P(language | host)

The last two factors are estimated from the corpus by aggregating the text model's predictions. Priors are smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards the corpus distribution,
reweighted in favour of the TLD's languages. Each level excludes its child's counts, and a host excludes the text
being classified, to avoid double counting. The likelihood dominates for long texts; short ones rely more on the
other factors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import map_texts
from farelens.llm.frames import (
    join_lookup,
    quoted_col,
    row_identity,
    text_or_empty,
    anti_join,
)
from farelens.llm.language_model import UNDETERMINED, LanguageModel, language_code
from farelens.scratch import scratch_table

# Top-level domains associated with each language.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg ma sa",
    "de": "at ch de li",
    "en": "au ca edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?+(?:[^/?#@]*@)?+([^/?#:\s]{1,253}?)\.?(?:[/?#:\s]|$)"
_DOMAIN = r"([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]*)?)$"
_SUFFIX = r"\.([a-z][^.]*)$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining language signals and accepting predictions.

    `smoothing` is the weight of the parent level's prior, as a pseudo-count of texts. `suffix_tilt` multiplies a
    language's prior under its associated TLDs. `declared_trust` is the assumed accuracy of declared languages
    before it is updated from the corpus.

    A text is accepted if its language is determined with at least `min_confidence` and is in `wanted`, if set.
    """

    smoothing: float = 5.0
    suffix_tilt: float = 20.0
    declared_trust: float = 0.9
    min_confidence: float = 0.65
    wanted: Sequence[str] | None = None


def declared_language(html: Column) -> Column:
    """Extract the language from the <html> lang attribute, falling back to the Content-Language meta tag."""
    return F.coalesce(
        *(
            language_code(F.regexp_extract(html, pattern, 1))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def _elementwise_sum(col_name: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(col_name)[i]) for i in range(length))).alias(col_name)


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _total(weights: Column | str) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)


def _normalised(weights: Column) -> Column:
    return _elementwise_product(
        weights, F.array_repeat(1 / _total(weights), F.size(weights))
    )


def _smoothed_counts(smoothing: float) -> Column:
    """Return a group member's leave-one-out counts plus pseudo-counts from the group's prior."""
    other_counts = F.zip_with(
        "group_counts",
        "likelihood",
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    return F.zip_with(
        other_counts, "group_prior", lambda count, prior: count + smoothing * prior
    )


def _host_priors(
    scored: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    fusion: FusionConfig,
) -> DataFrame:
    """Return each `host` with its summed likelihoods (`group_counts`) and the `group_prior` from its parent levels."""
    n_languages = len(languages)
    hosts = (
        scored.filter("n_trigrams > 0")
        .groupBy("host")
        .agg(_elementwise_sum("likelihood", n_languages))
    )
    host_parts = {
        "domain": F.regexp_extract("host", _DOMAIN, 1),
        "suffix": F.regexp_extract("host", _SUFFIX, 1),
    }
    hosts = scratch_table(hosts.withColumns(host_parts))
    domains = hosts.groupBy("suffix", "domain").agg(
        _elementwise_sum("likelihood", n_languages)
    )
    suffixes = hosts.groupBy("suffix").agg(_elementwise_sum("likelihood", n_languages))

    suffix_weights = [
        F.when(
            F.col("suffix").isin(TLDS_BY_LANGUAGE.get(language, "").split()),
            fusion.suffix_tilt,
        ).otherwise(1.0)
        * share
        for language, share in zip(languages, corpus_prior.tolist())
    ]
    counts = F.col("likelihood").alias("group_counts")
    prior = _normalised(_smoothed_counts(fusion.smoothing))
    groups = suffixes.select(
        "suffix", counts, _normalised(F.array(*suffix_weights)).alias("group_prior")
    )
    for members, parent_key, member_key in (
        (domains, "suffix", "domain"),
        (hosts, "domain", "host"),
    ):
        groups = join_lookup(members, groups, parent_key, member_key).select(
            member_key, counts, prior.alias("group_prior")
        )
    return groups


def _estimate_corpus_probabilities(
    scored: DataFrame, n_languages: int, fusion: FusionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus language prior and P(declaration | language), whose row 0 (no declaration) is all ones."""
    counts = np.zeros((n_languages + 1, n_languages))
    # Safe to collect: the row count is bounded by the number of model languages.
    for declared, sums in (
        scored.filter("n_trigrams > 0")
        .groupBy("declared")
        .agg(_elementwise_sum("likelihood", n_languages))
        .collect()
    ):
        counts[declared] = sums
    declaration_prior = np.where(
        np.eye(n_languages),
        fusion.declared_trust,
        (1 - fusion.declared_trust) / max(n_languages - 1, 1),
    )
    declaration_counts = counts[1:] + fusion.smoothing * declaration_prior
    totals = counts.sum(axis=0) + 1
    return totals / totals.sum(), np.vstack(
        [np.ones(n_languages), declaration_counts / declaration_counts.sum(axis=0)]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    *,
    text: str = "text",
    address: str | None = None,
    declared: str | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return `passthrough_cols`, `language`, `confidence` and `accepted` for each input row, including duplicates.

    `address` names a column of URLs or hostnames, and `declared` a column of language tags. Rows without an address
    are grouped as one host, and missing declarations are ignored. Null text or text without letters is UNDETERMINED
    with confidence 0. Ties go to the language that sorts first. Empty input returns no rows, and other columns are
    ignored. The text column is read once and never shuffled.
    """
    languages = F.lit(list(model.languages))
    n_languages = len(model.languages)
    host = (
        F.regexp_extract(F.lower(text_or_empty(address)), _HOST, 1)
        if address
        else F.lit("")
    )
    # 1-based index, with 0 for no declaration. Languages unknown to the model map to UNDETERMINED.
    position = F.array_position(
        languages, language_code(quoted_col(declared) if declared else F.lit(None))
    )
    declared_index = F.coalesce(
        F.when(position == 0, n_languages).otherwise(position), F.lit(0)
    ).cast("int")

    def score_batch(texts: pa.Array) -> list:
        likelihoods, n_trigrams = model.likelihoods(texts)
        return [likelihoods.tolist(), n_trigrams]

    metadata_cols = [
        F.struct(*passthrough_cols).alias("row"),
        host.alias("host"),
        declared_index.alias("declared"),
    ]
    scored = map_texts(
        docs,
        metadata_cols,
        text,
        "likelihood array<double>, n_trigrams bigint",
        score_batch,
    )
    scored = scratch_table(scored.withColumn("salt", F.monotonically_increasing_id()))
    corpus_prior, declaration_probs = _estimate_corpus_probabilities(
        scored, n_languages, fusion
    )

    with_priors = join_lookup(
        scored,
        _host_priors(scored, model.languages, corpus_prior, fusion),
        "host",
        "salt",
    )
    declaration_likelihood = F.slice(
        F.lit(declaration_probs.ravel()),
        F.col("declared") * n_languages + 1,
        n_languages,
    )
    joint = _elementwise_product(
        _elementwise_product("likelihood", declaration_likelihood),
        _smoothed_counts(fusion.smoothing),
    )
    best_language = F.element_at(
        languages, F.array_position("joint", F.array_max("joint")).cast("int")
    )
    has_letters = F.col("n_trigrams") > 0
    predictions = with_priors.withColumn("joint", joint).select(
        "row",
        F.when(has_letters, best_language).otherwise(UNDETERMINED).alias("language"),
        F.when(has_letters, F.array_max("joint") / _total("joint"))
        .otherwise(0.0)
        .alias("confidence"),
    )
    allowed_languages = [
        language
        for language in model.languages[:-1]
        if fusion.wanted is None or language in fusion.wanted
    ]
    is_accepted = F.col("language").isin(allowed_languages) & (
        F.col("confidence") >= fusion.min_confidence
    )
    return predictions.select(
        "row.*", "language", "confidence", is_accepted.alias("accepted")
    )


def drop_rejected_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    text: str = "text",
    address: str | None = None,
    declared: str | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return the rows accepted by `identify_languages`, unchanged.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    row_key = row_identity(key, text)
    predictions = identify_languages(
        docs,
        model,
        [row_key.alias("identity")],
        text=text,
        address=address,
        declared=declared,
        fusion=fusion,
    )
    return anti_join(
        docs, row_key, predictions.filter("NOT accepted").select("identity").distinct()
    )
