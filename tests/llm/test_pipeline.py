from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelens.llm.decontamination import find_benchmark_matches
from farelens.llm.simhash import find_near_duplicate_groups
from farelens.llm.tables import read_table
from farelens.llm.tokens import encoding, store
from farelens.scratch import scratch_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def ids(df) -> set:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_stage_outputs_propagate_to_token_files(spark, medium):
    tables = [read_table(spark, medium, "documents")]
    for stage in STAGES.values():
        tables.append(scratch_table(stage(spark, tables[-1], medium)))
    (
        raw_df,
        language_filtered_df,
        deduplicated_df,
        decontaminated_df,
        mixed_df,
        index_df,
    ) = tables
    assert all(df.dtypes == raw_df.dtypes for df in tables[:-1]) and set(
        sort_rows(mixed_df)
    ) < set(sort_rows(decontaminated_df)) < set(sort_rows(raw_df))
    assert language_filtered_df.count() > 0.99 * raw_df.count()
    assert (
        ids(deduplicated_df)
        == ids(
            find_near_duplicate_groups(language_filtered_df).filter(
                "doc_id = component_id"
            )
        )
        < ids(language_filtered_df)
    )
    assert (
        ids(deduplicated_df) - ids(decontaminated_df)
        == ids(
            find_benchmark_matches(
                deduplicated_df, read_table(spark, medium, "benchmark")
            )
        )
        != set()
    )
    assert max(Counter(sort_rows(mixed_df)).values()) > 1

    tokenizer = Tokenizer.from_str(encoding.read_tokenizer())
    token_rows = store.read_token_files(
        spark, index_df.first().file.rpartition("/")[0]
    ).collect()
    assert sort_rows(
        (row.doc_id, tokenizer.decode(row.ids[:-1])) for row in token_rows
    ) == sort_rows(mixed_df.select("doc_id", "text"))
    assert sort_rows(corpus_pipeline.run(spark, medium).drop("file")) == sort_rows(
        index_df.drop("file")
    )


def test_build_corpus_persists_token_files_and_mixture_plan(
    spark, small, tmp_path, capsys
):
    report = corpus_pipeline.build_corpus(spark, small, str(tmp_path)).collect()
    assert [(row.stage, row.reused) for row in report] == [
        (name, False) for name in STAGES
    ]
    plan_df = spark.read.parquet(f"{tmp_path}/source_mixing/1/files")
    tokens_df = store.read_token_files(spark, f"{tmp_path}/token_output/1/files")
    assert sort_rows(plan_df.select("doc_id", "n_tokens")) == sort_rows(
        tokens_df.select("doc_id", "n_tokens")
    )
    assert plan_df.select("step", "slot").distinct().count() == report[-1].n_rows > 0

    corpus_pipeline.main(["--data", small, "--output", str(tmp_path)])
    assert capsys.readouterr().out.count("|true") == len(STAGES)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 2),
        ("near_dedup", 7),
        ("decontamination", 13),
        ("source_mixing", None),
        ("token_output", 13),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small, name, n_rows):
    typical_row = read_stored_rows(small, "documents")[1]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, typical_row, typical_row])
    )
    result_df = STAGES[name](spark, docs_df, small)
    rows = sort_rows(result_df)
    assert len(rows) == n_rows if n_rows else len(rows) > 13
    assert name == "token_output" or (
        result_df.columns == docs_df.columns and set(rows) <= set(sort_rows(docs_df))
    )
    assert STAGES[name](spark, make_documents_df(spark, []), small).isEmpty()
