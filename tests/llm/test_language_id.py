import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm import queries
from farelens.llm.language_id import (
    FusionConfig,
    declared_language,
    drop_rejected_languages,
    identify_languages,
)
from farelens.llm.language_model import fit_language_model
from farelens.llm.tables import read_table
from farelens.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

# Two synthetic languages that differ only in their alphabets, and a word that is equally frequent in both.
ALPHABETS = {"de": "qrstuvwx", "en": "abcdefgh"}
SHARED_WORD = "zz"


def make_language_text(language: str, seed: int, n_words: int = 40) -> str:
    return f"{random_text(seed, n_words, ALPHABETS[language])} {SHARED_WORD}"


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(
            spark,
            [
                (0, make_language_text(language, seed), language)
                for language in ALPHABETS
                for seed in range(200)
            ],
        )
    )


def predict_languages(spark, model, rows, **options) -> dict:
    """Return predictions keyed by document ID for rows of (ID, text, declared language, URL or host)."""
    predictions = identify_languages(
        make_documents_df(spark, rows),
        model,
        address="source",
        declared="lang",
        **options,
    )
    return {row.doc_id: row for row in predictions.collect()}


def test_identifies_language_of_held_out_documents(spark, medium):
    docs = read_table(spark, medium, "documents")
    trained_model = fit_language_model(
        docs.where("doc_id % 2 = 0"), texts_per_language=50
    )
    predictions = identify_languages(
        docs.where("doc_id % 2 = 1"), trained_model, ["lang"], address="source"
    ).toPandas()
    assert (
        predictions.language == predictions.lang
    ).mean() > 0.98 and predictions.accepted.mean() > 0.99


def test_query_covers_documents_and_pages(spark, medium):
    predictions = queries.detect_text_languages(spark, medium).collect()
    url_languages = {
        page_id: url.split("/")[3]
        for page_id, url, _ in read_stored_rows(medium, "pages")
    }
    assert sorted(row.doc_id for row in predictions if row.page_id is None) == list(
        range(1000)
    )
    matches = [
        row.language == url_languages[row.page_id]
        for row in predictions
        if row.doc_id is None
    ]
    assert len(matches) == len(url_languages) and np.mean(matches) > 0.97


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model, either_size
):
    site_languages = {
        "https://de.mixed.com/": "de",
        "en.mixed.com": "en",
        "a.site.co.zz": "de",
        "a.other.co.zz": "en",
    }
    unambiguous_rows = [
        (0, make_language_text(language, seed), language, site)
        for site, language in site_languages.items()
        for seed in range(30)
    ]
    german_cases = {
        "host": (SHARED_WORD, None, "HTTP://jo@DE.mixed.com.:80/en"),
        "domain": (SHARED_WORD, None, "new.site.co.zz"),
        "suffix": (SHARED_WORD, None, "https://unseen.de"),
        "declaration": (SHARED_WORD, "DE-at", "unseen.org"),
        "text": (make_language_text("de", 99), "en", "en.mixed.com"),
    }
    english_cases = [
        (SHARED_WORD, None, "en.mixed.com"),
        (SHARED_WORD, None, "new.other.co.zz"),
        (SHARED_WORD, None, "unseen.uk"),
    ]
    rows = [
        (doc_id, *case)
        for doc_id, case in enumerate(
            [*german_cases.values(), *english_cases, (SHARED_WORD, None, "x.net")], 1
        )
    ]
    predictions = predict_languages(spark, model, unambiguous_rows + rows)
    assert [predictions[doc_id].language for doc_id in range(1, 9)] == ["de"] * 5 + [
        "en"
    ] * 3
    assert [predictions[doc_id].accepted for doc_id in range(1, 10)] == [True] * 8 + [
        False
    ]


def test_posterior_matches_direct_computation(spark, model):
    hosts = ["a.x.com", "a.x.com", "a.x.com", "b.x.com", "c.y.com", "c.y.org"]
    texts = [SHARED_WORD, "qr", "ab", "abc", "qrs", "st"]
    likelihoods, _ = model.likelihoods(pa.array(texts))
    prior = (likelihoods.sum(axis=0) + 1) / (len(texts) + 3)
    for peer_indices in ([4], [3], [1, 2]):
        prior = (likelihoods[peer_indices].sum(axis=0) + 5 * prior) / (
            len(peer_indices) + 5
        )
    posterior = likelihoods[0] * prior / (likelihoods[0] @ prior)
    predictions = predict_languages(
        spark,
        model,
        [(doc_id, texts[doc_id], None, host) for doc_id, host in enumerate(hosts)],
    )
    assert predictions[0][1:3] == (
        model.languages[posterior.argmax()],
        pytest.approx(posterior.max()),
    )


def test_rejects_unknown_and_disallowed_languages(spark, model):
    rows = [
        (1, random_text(1, 40, "абвгдежз"), "ru"),
        (2, "12 34 !?", "en"),
        (3, make_language_text("de", 1)),
        (4, make_language_text("en", 1)),
    ]
    predictions = predict_languages(
        spark, model, rows, fusion=FusionConfig(wanted=["en"])
    )
    expected = [(1, "und", False), (2, "und", False), (3, "de", False), (4, "en", True)]
    assert (
        sort_rows(
            (row.doc_id, row.language, row.accepted) for row in predictions.values()
        )
        == expected
    )


def test_edge_case_rows_are_classified_by_content(spark, either_size):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    trained_model = fit_language_model(docs)
    non_blank_rows = [row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()]
    predictions = identify_languages(
        docs, trained_model, address="source", declared="lang"
    ).select("doc_id", "language")
    assert sort_rows(predictions) == sort_rows(
        (row[0], row[2] if row in non_blank_rows else "und")
        for row in EDGE_CASE_DOCUMENTS
    )
    assert sort_rows(drop_rejected_languages(docs, trained_model)) == sort_rows(
        with_clashing_columns(make_documents_df(spark, non_blank_rows))
    )


def test_accepts_no_rows_with_empty_input_or_untrained_model(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_language_model(make_documents_df(spark, []))
    assert sort_rows(
        identify_languages(make_documents_df(spark, [(1, "abc")]), untrained_model)
    ) == [(1, "und", 1.0, False)]


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    rows = [(doc_id, make_language_text("en", doc_id), "en") for doc_id in range(30)]
    log_probabilities = [
        fit_language_model(docs, texts_per_language=10).log_probabilities
        for docs in (
            make_documents_df(spark, rows),
            make_documents_df(spark, rows + rows[:15] * 9).repartition(5),
        )
    ]
    assert np.array_equal(*log_probabilities)


def test_extracts_declared_language_from_html(spark):
    pages = {
        "<!DOCTYPE html><HTML class=x LANG='pt-BR'>": "pt",
        "<html xml:lang=de><meta http-equiv=content-language content=fr>": "de",
        '<html lang=""><meta content="es, en" http-equiv="Content-Language">': "es",
        "<html data-lang=it><p lang=fr>": None,
        None: None,
    }
    result_df = create_local_df(spark, zip(pages), "html string").select(
        "html", declared_language(F.col("html"))
    )
    assert dict(result_df.collect()) == pages
