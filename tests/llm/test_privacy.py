"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import queries
from farelens.llm.privacy.detection import find_pii, mask_pii, detect_pii
from farelens.llm.privacy.disguises import disguise_cue, deobfuscate
from farelens.llm.privacy.identifiers import PII_TYPES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PLAIN_FRAGMENTS = [
    *"a@.. -+()01é\U0001f600\n",
    "255",
    "256",
    "1.2",
    "a.b",
    "@x.y",
    "0000",
    "4111111111111111",
    "+1 555",
]
OBFUSCATED_FRAGMENTS = [
    *"Oоｏ１​ ſ",
    " at ",
    "[at]",
    " DOT ",
    "(.)",
    "com",
    "one",
    "FÜNF",
    "un",
    "plus",
    "&#64;",
]
OBFUSCATED_FRAGMENTS += [
    "&#x2e;",
    "%40",
    " . ",
    " AT ",
    "a.com",
    "double ",
    "j o @ e",
    " x . y",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS), max_size=20
).map("".join)


def is_valid_match(pii_type: str, match: str) -> bool:
    digits = [int(char) for char in match if char.isdigit()]
    luhn_sum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits[::-1])
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[pii_type]


def brute_force_pii_spans(text: str) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_match(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_brute_force_on_unobfuscated_text(spark, medium):
    expected = []
    for doc_id, text, *_ in read_stored_rows(medium, "documents"):
        spans = brute_force_pii_spans(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert all(any(row[i] for row in expected) for i in range(1, 5))
    assert sort_rows(queries.find_pii_spans(spark, medium)) == sort_rows(expected)


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(TEXT_STRATEGY)
def test_detects_unobfuscated_pii_in_any_context(text):
    findings = detect_pii(text)
    assert [
        finding[:3] for finding in findings if not finding.disguised
    ] == brute_force_pii_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS), max_size=4
        ).map("".join),
        min_size=40,
    )
)
def test_obfuscation_prefilter_has_no_false_negatives(texts):
    prefilter_matches = pc.match_substring_regex(
        pa.array(texts), disguise_cue()
    ).to_pylist()
    assert all(
        is_match or deobfuscate(text)[0] == text
        for text, is_match in zip(texts, prefilter_matches)
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo dot doe AT mail dot example DOT com"),
        ("email", "jo(at)example.org"),
        ("email", "jo @ example.org"),
        ("email", "jo&#64;example&#46;org"),
        ("email", "&#106;&#x6F;&#x40;example&period;or&#103;"),
        ("email", "jo%40example.org"),
        ("email", "jo  [at]  example  [dot]  org"),
        ("email", "jo @ example . org"),
        ("email", "jo AT example.org"),
        ("email", "jo  at  example  dot  org"),
        ("email", "jo dot doe at example dot xyz"),
        (
            "email",
            "jo@ex\N{LATIN SMALL LETTER ALPHA}mple.or\N{LATIN SMALL LETTER SCRIPT G}",
        ),
        ("email", "j o @ e x a m p l e . o r g"),
        ("ip", "192 . 0 . 2 . 17"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}@\N{CYRILLIC SMALL LETTER IE}xam​ple.org",
        ),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "4111​1111‑1111 1l11"),
        ("card", "٤١١١١١١١١١١١١١١١"),
        ("phone", "plus one two oh two five five five 01 four two"),
        ("phone", "+49 drei null fünf fünf fünf 01 4 zwei"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguised):
    prefix = "\U0001f600 six [dot] so­ft: "
    expected_span = (kind, len(prefix), len(prefix) + len(disguised), True)
    assert expected_span in detect_pii(f"{prefix}{disguised}; five (dot) more")


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product, available at example.org since one or two years.",
        "SHOP AT EXAMPLE.ORG TODAY, double or nothing, J R R wrote a b c . d e f",
        "we met at noon . it rained , so we stayed at home . in time it stopped .",
        "Meet at 10.30 at gate four, plus one guest.",
        "Il a un 411111111111114 et dos 411111111111112.",
        "Привет, как дела? one dot two dot three",
    ],
)
def test_no_false_positives_in_prose(text):
    assert detect_pii(text) == []


def test_plain_email_span_excludes_adjacent_sentences():
    assert detect_pii("it rained . jo@example.org . in time it stopped") == [
        ("email", 12, 26, False)
    ]


@pytest.mark.parametrize(
    "unit", [*"1a[ 0", "1.", "a@", "@a.", "+1(", "one ", " at a dot", "a ", "a a @ "]
)
def test_detection_takes_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    detect_pii(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 5


def test_find_pii_handles_edge_case_rows_and_scans_to_end_of_long_text(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, (1, f"{LONG_TEXT} jo(at)example.org")]
        )
    )
    long_text_findings = [("email", len(LONG_TEXT) + 1, len(LONG_TEXT) + 18, True)]
    actual = [
        (doc_id, list(map(tuple, findings)))
        for doc_id, findings in find_pii(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [*((row[0], []) for row in EDGE_CASE_DOCUMENTS), (1, long_text_findings)]
    )
    assert find_pii(make_documents_df(spark, [])).isEmpty()


def test_mask_pii_replaces_each_original_span_once(spark):
    docs_df = make_documents_df(
        spark, [(1, "é jo dot doe@example.org, 192[.]0[.]2[.]1!"), (2, None)]
    )
    assert sort_rows(mask_pii(docs_df)) == [(1, "é [EMAIL], [IP]!"), (2, "")]
