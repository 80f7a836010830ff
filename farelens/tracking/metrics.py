"""Reports on final run metrics: best trials, feature engineering improvements and alerts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.drift.raw_features import PSI_MODERATE, PSI_SIGNIFICANT
from farelens.evaluation.summaries import CONCEPT_DRIFT_PERCENT
from farelens.functions.json_fields import text_field
from farelens.layout import BASELINE, ENGINEERED
from farelens.operators.ordering import top_per_group
from farelens.scratch import checkpoint

# The maximum of this key gives a metric's final value, regardless of row order, duplicates and batch boundaries.
RECENCY_KEY = "struct(step, logged_at, metric_value)"
_IS_VALID_VALUE = "metric_value IS NOT NULL AND NOT isnan(metric_value)"


def get_final_metrics(
    run_metrics: DataFrame, keys: Sequence[str] = ("run_id", "metric")
) -> DataFrame:
    """Return the valid value at the highest step per run and metric, breaking ties by latest time, then largest value."""
    return (
        run_metrics.filter(_IS_VALID_VALUE)
        .groupBy(*keys)
        .agg(F.expr(f"max({RECENCY_KEY}) AS final"))
        .select(*keys, "final.*")
    )


def pivot_final_metrics(run_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot the final values of the given metrics into columns, with one row per run."""
    agg_exprs = (
        F.expr(
            f"max(IF(metric = {name!r}, {RECENCY_KEY}, NULL)).metric_value AS {name}"
        )
        for name in metrics
    )
    return (
        run_metrics.filter(F.col("metric").isin(*metrics))
        .filter(_IS_VALID_VALUE)
        .groupBy("run_id")
        .agg(*agg_exprs)
    )


def find_best_trials(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return each sweep's trial counts and its completed trial with the lowest MAE, breaking ties by lowest run ID."""
    return (
        runs.filter("sweep_id IS NOT NULL")
        .join(pivot_final_metrics(run_metrics, ("mae", "mape")), "run_id", "left")
        .groupBy("sweep_id")
        .agg(
            F.expr("count(*) AS n_trials"),
            F.expr("count(mae) AS n_completed"),
            F.expr(
                "min(struct(mae, run_id, run_name, mape, config)) FILTER (WHERE mae IS NOT NULL) AS best"
            ),
        )
        .withColumn("model_type", text_field("best.config", "model_type"))
        .selectExpr(
            "sweep_id",
            "n_trials",
            "n_completed",
            *(
                f"best.{name} AS best_{name}"
                for name in ("run_id", "run_name", "mae", "mape")
            ),
            "model_type",
        )
    )


def compare_feature_sets(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return the latest baseline and engineered evaluations and the MAE improvement per workspace and model."""
    groups = (BASELINE, ENGINEERED)
    keys = ["workspace_id", "model_name"]
    evaluations = (
        runs.filter(f"run_group IN {groups} AND startswith(run_name, run_group || '-')")
        .withColumn("model_name", F.expr("substring(run_name, length(run_group) + 2)"))
        .join(
            pivot_final_metrics(run_metrics, ("mae", "rmse")).filter("mae IS NOT NULL"),
            "run_id",
        )
    )
    evaluation_struct = "struct(started_at, run_id, mae, rmse)"
    latest_exprs = (
        f"max(IF(run_group = '{group}', {evaluation_struct}, NULL)) AS {group}"
        for group in groups
    )
    improvement_expr = "try_divide(mae_baseline - mae_engineered, mae_baseline) * 100"
    comparison_df = checkpoint(
        evaluations.groupBy(*keys)
        .agg(*map(F.expr, latest_exprs))
        .selectExpr(
            *keys,
            *(
                f"{group}.{metric} AS {metric}_{group}"
                for metric in ("mae", "rmse")
                for group in groups
            ),
        )
        .filter("mae_baseline IS NOT NULL AND mae_engineered IS NOT NULL")
        .withColumn("improvement_pct", F.expr(f"rint({improvement_expr} * 10) / 10"))
    )
    improvements_df = comparison_df.filter("improvement_pct IS NOT NULL")
    top_models_df = top_per_group(
        improvements_df,
        ["workspace_id"],
        [F.desc("improvement_pct"), "model_name"],
        1,
        "place",
    )
    ranked_df = comparison_df.join(top_models_df.select(*keys, "place"), keys, "left")
    return ranked_df.selectExpr(
        *comparison_df.columns, "place IS NOT NULL AS is_largest_gain"
    )


@dataclass(frozen=True)
class AlertRule:
    """Alert at `level` when a metric matching the SQL predicate `metrics` satisfies `value <sign> threshold`."""

    metrics: str
    sign: str
    threshold: float
    level: str


_STABILITY_METRICS = "metric = 'label_psi' OR startswith(metric, 'psi_')"
ALERT_RULES = (
    AlertRule(_STABILITY_METRICS, ">", PSI_SIGNIFICANT, "ERROR"),
    AlertRule(_STABILITY_METRICS, ">=", PSI_MODERATE, "WARN"),
    AlertRule("metric = 'mae_pct_increase'", ">", CONCEPT_DRIFT_PERCENT, "ERROR"),
)


def find_alerts(
    runs: DataFrame, run_metrics: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return one alert per known run and metric whose final value triggers a rule, using the first matching rule."""
    monitored_df = run_metrics.filter(
        " OR ".join(f"({rule.metrics})" for rule in rules)
    )
    when_clauses = " ".join(
        f"""WHEN ({rule.metrics}) AND metric_value {rule.sign} {rule.threshold}D
            THEN struct({rule.threshold}D AS threshold, {rule.level!r} AS alert_level)"""
        for rule in rules
    )
    return (
        get_final_metrics(monitored_df)
        .withColumn("alert", F.expr(f"CASE {when_clauses} END"))
        .filter("alert IS NOT NULL")
        .join(runs, "run_id")
        .select("run_id", "metric", "workspace_id", "metric_value", "alert.*")
    )
