import random
import re

import pyarrow as pa
import pytest

from farelens.llm import queries
from farelens.llm.batches import normalise_texts
from farelens.llm.containment import ContainmentIndex
from farelens.llm.decontamination import (
    OverlapConfig,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    random_text,
    read_stored_rows,
    make_corpus_df,
    with_clashing_columns,
)

EMBEDDED_EXCERPT = " ".join(LONG_TEXT.split()[200_000:200_007])
EDGE_CASE_ITEMS = [
    (1, EMBEDDED_EXCERPT),
    (1, EMBEDDED_EXCERPT),
    (2, EMBEDDED_EXCERPT),
    (3, None),
    (4, ""),
    (5, "?!"),
]
EDGE_CASE_ITEMS += [(None, random_text(3, 12)), (6, random_text(2, 30))]


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingle_set(text))
    ]
    shingled_docs = [(doc_id, shingle_set(text)) for doc_id, text, *_ in docs]
    counts = (
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
    )
    return [(*row, row[2] / row[3]) for row in counts if 5 * row[2] >= 4 * row[3]]


def test_query_matches_brute_force(spark, medium):
    docs = read_stored_rows(medium, "documents")
    contaminated_ids = {
        row[0]
        for row in brute_force_contamination(
            docs, read_stored_rows(medium, "benchmark")
        )
    }
    report = queries.detect_benchmark_contamination(spark, medium).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and sort_rows(report) == sort_rows(
        (row[0], row[0] in contaminated_ids) for row in docs
    )


def test_finds_all_matches_across_benchmark_blocks(spark, medium):
    docs = read_stored_rows(medium, "documents")
    items = read_stored_rows(medium, "benchmark")
    matches_df = find_benchmark_matches(
        make_documents_df(spark, docs),
        make_corpus_df(spark, "benchmark", items),
        overlap=OverlapConfig(block_bytes=6000),
    )
    assert sort_rows(matches_df) == sort_rows(brute_force_contamination(docs, items))


def test_finds_fragmented_items_of_any_size_at_threshold():
    rng, texts = random.Random(2), []
    items = [
        random_text(100 + size, size)
        for size in (1, 4, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300, 1500)
    ]
    for i in range(400):
        words = rng.choice(items).split()
        words = words[: len(words) - rng.randint(0, len(words) // 4)]
        split_index = rng.randint(0, len(words))
        parts = [
            random_text(i, rng.choice([0, 900])),
            *words[: split_index + 4],
            random_text(-i, 200),
            *words[split_index:],
        ]
        texts.append(" ".join(parts if i % 5 else words))
    index = ContainmentIndex(normalise_texts(pa.array(items)), 5, 0.8, 1e-6)
    expected = brute_force_contamination(list(enumerate(texts)), list(enumerate(items)))
    assert (
        list(index.partitions) == [16, 32, 64, 128, 512, 2048]
        and 200 < len(expected) < 380
    )
    assert sort_rows(index.search(normalise_texts(pa.array(texts)))) == sort_rows(
        row[:-1] for row in expected
    )


def test_matching_ignores_case_and_punctuation(spark):
    item = "Où est la gare, s'il vous plaît?"
    rows = [
        (1, "x OÙ!! EST | LA\nGARE «S’IL» VOUS PLAÎT y"),
        (2, "Où est la gare, madame?"),
    ]
    rows += [(3, "Yes."), (4, "Yes sir")]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_corpus_df(spark, "benchmark", [(7, item), (8, "yes")]),
    )
    assert sort_rows(matches_df) == [(1, 7, 4, 4, 1.0), (3, 8, 1, 1, 1.0)]


def test_edge_case_rows_are_reported_and_dropped_by_content(spark, either_size):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    items = make_corpus_df(spark, "benchmark", EDGE_CASE_ITEMS)
    expected_matches = {3: (1, 6), 5: (1, None), 6: (1, None), 8: (1, None), 9: (2, 1)}
    assert sort_rows(contamination_report(docs, items)) == sort_rows(
        (
            (row[0], True, *expected_matches[i], 1.0)
            if i in expected_matches
            else (row[0], False, 0, None, None)
        )
        for i, row in enumerate(EDGE_CASE_DOCUMENTS)
    )
    clean_rows = [
        row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in expected_matches
    ]
    assert sort_rows(drop_contaminated(docs, items)) == sort_rows(
        with_clashing_columns(make_documents_df(spark, clean_rows))
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert contamination_report(
        make_documents_df(spark, []),
        make_corpus_df(spark, "benchmark", EDGE_CASE_ITEMS),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS[:3]),
            make_corpus_df(spark, "benchmark", []),
        ).count()
        == 3
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="usable"):
        OverlapConfig(threshold=0)


def test_shared_prefix_does_not_cause_false_positives():
    prefix = "answer the following question with one of the letters below"
    index = ContainmentIndex(
        normalise_texts(
            pa.array([f"{prefix} {random_text(seed, 20)}" for seed in range(3000)])
        ),
        5,
        0.8,
        1e-6,
    )
    texts = [f"{prefix} {random_text(seed, 20)}" for seed in range(2999, 3100)]
    assert list(index.search(normalise_texts(pa.array(texts)))) == [(0, 2999, 26, 26)]
