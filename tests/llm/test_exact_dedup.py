import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farelens.llm import queries, sql
from farelens.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, run_sql


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.find_exact_duplicates(spark, medium),
        run_sql(medium, sql.EXACT_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_groups_edge_case_rows_across_multiple_salts(spark, rows):
    docs = with_clashing_columns(make_documents_df(spark, rows)).repartition(7)
    assert sort_rows(exact_duplicate_groups(docs, partitions_per_salt=1)) == sort_rows(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_deduplication_keeps_one_complete_row_per_text(spark, rows):
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_rows = sort_rows(
        drop_exact_duplicates(docs.repartition(7), partitions_per_salt=1)
    )
    assert set(deduplicated_rows) <= set(sort_rows(docs))
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in brute_force_dedup(rows)
        if is_kept
    ]
    assert sort_rows(
        (row[0], row[-1]) for row in brute_force_dedup(deduplicated_rows)
    ) == sort_rows(expected)


def test_case_folding_is_ascii_only(spark):
    rows = list(enumerate(["ÉA", "Éa", "éa", "K", "\N{KELVIN SIGN}", "k", "k "]))
    keep_ids = dict(
        exact_duplicate_groups(make_documents_df(spark, rows))
        .select("doc_id", "keep_id")
        .collect()
    )
    assert keep_ids == {0: 1, 1: 1, 2: 2, 3: 5, 4: 4, 5: 5, 6: 6}


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id % 50}")
        for doc_id in range(600)
    ]
    docs = make_documents_df(spark, rows).repartition(9)
    groups = exact_duplicate_groups(
        docs, digest=lambda content: F.length(content) * 0, partitions_per_salt=2
    )
    assert sort_rows(groups.drop("digest")) == sort_rows(
        row[:-1] for row in brute_force_dedup(rows)
    )


def test_plan_has_single_scan_partial_aggregation_and_no_python_udfs(spark, small):
    groups = queries.find_exact_duplicates(spark, small)
    groups.collect()
    plan = physical_plan(groups).partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "partial_collect_list" in plan
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Broadcast")
    )
