from collections import Counter

import numpy as np
import pytest

from farelens.llm import queries
from farelens.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    mix_documents,
    plan_mixture,
)
from farelens.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    with_clashing_columns,
)

SIZES = np.array([100.0, 1000.0, 90_000.0])
N_SOURCES = np.array([2.0, 3.0, 1.0])
TOTAL_SIZE = int(SIZES @ N_SOURCES)
MAX_DOCUMENT_LENGTH = 40


def entropy(weights) -> float:
    probabilities = np.array(weights) / sum(weights)
    return -(probabilities * np.log2(probabilities)).sum()


def compute_source_weights(exponent: float) -> np.ndarray:
    return np.repeat(SIZES, N_SOURCES.astype(int)) ** exponent


@pytest.fixture
def skewed(spark):
    source_expr = "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 5 = 0 THEN 'medium' ELSE 'hot' END AS source"
    return spark.range(3000).selectExpr(
        "id AS doc_id",
        source_expr,
        f"1 + pmod(hash(id), {MAX_DOCUMENT_LENGTH}) AS n_tokens",
    )


def test_exponent_meets_target_entropy():
    exponent = choose_exponent(
        SIZES, N_SOURCES, TOTAL_SIZE, MixtureConfig(target_entropy=2.0, max_epochs=1000)
    )
    assert entropy(compute_source_weights(exponent)) == pytest.approx(2.0)


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_source_weights(
        choose_exponent(
            SIZES,
            N_SOURCES,
            TOTAL_SIZE,
            MixtureConfig(target_entropy=2.0, max_epochs=3),
        )
    )
    assert (
        TOTAL_SIZE * weights / weights.sum() / compute_source_weights(1)
    ).max() == pytest.approx(3) and entropy(weights) < 2


@pytest.mark.parametrize(("target", "exponent"), [(0.0, 1.0), (99.0, 0.0)])
def test_unreachable_target_entropy_clamps_exponent(target, exponent):
    assert (
        choose_exponent(
            SIZES,
            N_SOURCES,
            TOTAL_SIZE,
            MixtureConfig(target_entropy=target, max_epochs=1000),
        )
        == exponent
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, N_SOURCES, 5 * TOTAL_SIZE, MixtureConfig())


def test_source_budgets_are_spread_evenly_across_documents_and_steps(
    skewed, either_size
):
    config = MixtureConfig(
        target_entropy=1.4, max_epochs=20, budget=50_000, block_tokens=200
    )
    plan = plan_mixture(skewed, config).toPandas().sort_values(["step", "slot"])
    corpus = skewed.toPandas()
    unnormalized_weights = (
        corpus.groupby("source", dropna=False).n_tokens.sum() ** plan.exponent[0]
    )
    weights = (unnormalized_weights / unnormalized_weights.sum()).to_numpy()
    by_source = plan.groupby("source", dropna=False)
    assert entropy(weights) == pytest.approx(
        1.4
    ) and by_source.weight.first().to_numpy() == pytest.approx(weights)
    assert by_source.n_tokens.sum().to_numpy() == pytest.approx(
        50_000 * weights, abs=MAX_DOCUMENT_LENGTH / 2 + 1
    )

    corpus["readings"] = corpus.doc_id.map(Counter(plan.doc_id))
    sample_counts = corpus.groupby("source", dropna=False).readings
    assert (
        (sample_counts.max() - sample_counts.min()).max() == 1
        and sample_counts.min()["hot"] == 0
        and sample_counts.max().max() > 2
    )
    assert (
        not plan.duplicated(["step", "slot"]).any()
        and not plan.duplicated(["doc_id", "epoch"]).any()
    )
    assert by_source.epoch.is_monotonic_increasing.all()
    first_epoch_ids, second_epoch_ids = (
        plan[plan.source.isna() & (plan.epoch == epoch)].doc_id.tolist()
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    first_quarter_tokens = (
        plan[: len(plan) // 4].groupby("source", dropna=False).n_tokens.sum()
    )
    assert (
        first_quarter_tokens / first_quarter_tokens.sum()
    ).to_numpy() == pytest.approx(weights, abs=0.02)


def test_plan_depends_on_seed_but_not_partitioning(skewed):
    def get_plan_order(df, seed):
        return sort_rows(
            plan_mixture(df, MixtureConfig(block_tokens=500, seed=seed)).select(
                "doc_id", "step", "slot"
            )
        )

    assert (
        get_plan_order(skewed, 1)
        == get_plan_order(skewed.repartition(5), 1)
        != get_plan_order(skewed, 2)
    )


def test_plan_handles_invalid_token_counts_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "a", 0),
        (2, "a", -5),
        (3, "a", 4),
        (3, "a", 4),
        (3, "b", 2),
    ]
    plan_df = plan_mixture(
        create_local_df(spark, rows, "doc_id long, source string, n_tokens int"),
        MixtureConfig(flattening=0),
    )
    expected = [
        (None, None, 1, 0),
        (1, "a", 1, 0),
        (2, "a", 1, 0),
        (3, "a", 8, 0),
        (3, "b", 2, 0),
    ]
    assert sort_rows(row[:4] for row in plan_df.collect()) == sort_rows(expected)


def test_proportional_mixture_returns_each_row_once_with_all_columns(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    mixed_df = mix_documents(docs_df, MixtureConfig(flattening=0), order="place")
    assert mixed_df.columns == [*docs_df.columns, "place"] and sort_rows(
        mixed_df.drop("place")
    ) == sort_rows(docs_df)


def test_empty_input_or_zero_budget_returns_no_rows(spark, skewed):
    assert (
        mix_documents(make_documents_df(spark, [])).isEmpty()
        and plan_mixture(skewed, MixtureConfig(budget=0)).isEmpty()
    )


def test_query_flattens_source_distribution(spark, medium):
    plan = queries.build_source_mixture(spark, medium).toPandas()
    proportional_plan = queries.build_source_mixture(
        spark, medium, MixtureConfig(flattening=0)
    ).toPandas()
    assert (
        len(proportional_plan) == proportional_plan.doc_id.nunique() == 1000
        and 0 < plan.exponent[0] < 1
    )
    assert entropy(plan.groupby("source").n_tokens.sum()) > entropy(
        proportional_plan.groupby("source").n_tokens.sum()
    )
    assert plan.n_tokens.sum() == pytest.approx(
        proportional_plan.n_tokens.sum(), rel=0.02
    )
