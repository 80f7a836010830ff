"""Monthly drift analysis against a reference month, computed in a single pass instead of a loop over months."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farelens.drift.raw_features import (
    WATCHED_FEATURES,
    count_sides,
    feature_report,
    judge_drift,
    label_report,
    measure_drift,
)
from farelens.functions.numeric import double_literal, percent_of
from farelens.operators.histograms import histogram
from farelens.operators.stacking import union_all
from farelens.quality.cleaning import clean_for_monitoring, clean_train
from farelens.schema import FILE_MONTH, PICKUP
from farelens.scratch import checkpoint
from farelens.session import create_local_df, run_concurrently
from farelens.tracking.run_log import Run

REFERENCE_MONTH = "2024-01"
JANUARY = 1
LOGGED_METRICS = ("psi", "ks_pvalue", "drifted")

# Supported grouping keys: month number (aggregates across years) or YYYY-MM.
MONTH_NUMBER = "month_num"
CALENDAR_MONTH = "pickup_month"
# Group trips by a numeric key and format the month label only after aggregation.
_PERIOD_EXPRS = {
    MONTH_NUMBER: f"month({PICKUP})",
    CALENDAR_MONTH: f"unix_date(trunc(CAST({PICKUP} AS DATE), 'month'))",
}
_PERIOD_LABEL_EXPRS = {
    MONTH_NUMBER: MONTH_NUMBER,
    CALENDAR_MONTH: f"date_format(CAST(date_from_unix_date({CALENDAR_MONTH}) AS TIMESTAMP_NTZ), 'yyyy-MM')",
}

_COUNT_DRIFTED = "CAST(count_if(drifted) AS INT) AS n_drifted_features"


def _reference_trips(trips: DataFrame, reference_month: str) -> DataFrame:
    return clean_train(trips.filter(F.col(FILE_MONTH) == reference_month))


def get_reference_and_current_trips(
    trips: DataFrame, reference_month: str = REFERENCE_MONTH, period: str = MONTH_NUMBER
) -> tuple[DataFrame, DataFrame]:
    """Return the reference trips, and all monitored trips with a numeric pickup month key in the `period` column."""
    current = clean_for_monitoring(trips).withColumn(
        period, F.expr(_PERIOD_EXPRS[period])
    )
    return _reference_trips(trips, reference_month), current


@dataclass(frozen=True)
class MonthlyAnalysis:
    """Per-month value counts, drift test results and model error."""

    period: str
    counts: DataFrame
    tests: DataFrame
    reference_mae: float | None
    maes: dict[int | str, float]

    @classmethod
    def run(
        cls,
        trips: DataFrame,
        with_errors: Callable[[DataFrame], DataFrame],
        reference_month: str = REFERENCE_MONTH,
        period: str = MONTH_NUMBER,
    ) -> "MonthlyAnalysis":
        """Run the analysis. `with_errors` maps cleaned trips to scored trips with `period` and `abs_error` columns."""
        reference, current = get_reference_and_current_trips(
            trips, reference_month, period
        )
        # Reference rows have a null period after the union, so the null group holds the reference MAE.
        errors = (
            with_errors(union_all([reference, current]))
            .groupBy(period)
            .avg("abs_error")
        )
        period_label = {period: F.expr(_PERIOD_LABEL_EXPRS[period])}
        tasks = [
            partial(count_sides, reference, current, month=period),
            errors.withColumns(period_label).collect,
        ]
        raw_counts, mae_rows = run_concurrently(trips.sparkSession, tasks)
        counts = raw_counts.withColumns(period_label)
        maes = dict(mae_rows)
        reference_mae = maes.pop(None, None)
        return cls(
            period, counts, checkpoint(judge_drift(counts, period)), reference_mae, maes
        )

    @property
    def worst_month(self) -> int | str | None:
        return max(sorted(self.maes), key=self.maes.get, default=None)

    @cached_property
    def worst_features(self) -> list[str]:
        """The top two drifted features by PSI in the month with the highest MAE."""
        drifted = self.features().filter(self.is_worst() & F.col("drifted"))
        return [row.feature for row in drifted.orderBy("psi_rank").take(2)]

    def features(self) -> DataFrame:
        """Return the feature drift report for each month."""
        return feature_report(self.tests, [self.period])

    def summary(self) -> DataFrame:
        """Return one row per month with MAE versus the reference, the drifted feature count and label drift."""
        period = self.period
        reference_mae = double_literal(self.reference_mae)
        schema = f"{period} {dict(self.tests.dtypes)[period]}, mae double"
        drifted_counts = self.features().groupBy(period).agg(F.expr(_COUNT_DRIFTED))
        mae_delta = F.col("mae") - reference_mae
        month_label = F.expr(
            f"monthname(make_date(2000, {MONTH_NUMBER}, 1)) AS month_label"
        )
        return (
            label_report(self.tests, [period])
            .join(drifted_counts, period)
            .join(
                create_local_df(self.tests.sparkSession, self.maes.items(), schema),
                period,
                "left",
            )
            .select(
                period,
                *([month_label] if period == MONTH_NUMBER else []),
                F.expr("n_cur AS n_trips"),
                "mae",
                reference_mae.alias("reference_mae"),
                mae_delta.alias("mae_delta"),
                percent_of(mae_delta, reference_mae).alias("mae_pct_increase"),
                "n_drifted_features",
                *(
                    F.expr(f"{name} AS label_{name}")
                    for name in (*LOGGED_METRICS, "ref_mean", "cur_mean")
                ),
            )
        )

    def monitoring_table(self) -> DataFrame:
        """Return `summary` with the worst month flagged. `mae_pct_increase` is null wherever `mae_delta` is null."""
        pct_increase = F.when(F.col("mae_delta").isNotNull(), F.col("mae_pct_increase"))
        summary = self.summary().withColumn("mae_pct_increase", pct_increase)
        index = summary.columns.index("n_drifted_features")
        return summary.select(
            *summary.columns[:index],
            self.is_worst().alias("is_worst"),
            *summary.columns[index:],
        )

    def as_runs(self, monthly_rows: Sequence[Row]) -> list[Run]:
        """Build one tracking run per `monitoring_table` row, including per-feature drift metrics."""
        metrics = {row[self.period]: row.asDict() for row in monthly_rows}
        for row in self.features().collect():
            metrics[row[self.period]] |= {
                f"{metric}_{row.feature}": row[metric] for metric in LOGGED_METRICS
            }
        return [
            _monitoring_run(str(run_metrics.pop(self.period)), run_metrics)
            for run_metrics in metrics.values()
        ]

    def error_curve(self) -> DataFrame:
        """Return monthly MAE versus the January baseline, with the worst month's top drifted features."""
        baseline = double_literal(self.maes.get(JANUARY))
        is_worst = self.is_worst()
        top_features = F.when(
            is_worst, F.lit(self.worst_features).cast("array<string>")
        )
        return self.summary().select(
            "month_num",
            "month_label",
            "mae",
            "n_drifted_features",
            baseline.alias("baseline_mae"),
            (F.col("mae") - baseline).alias("mae_vs_baseline"),
            is_worst.alias("is_worst"),
            F.get(top_features, 0).alias("first_drifted"),
            F.get(top_features, 1).alias("second_drifted"),
        )

    def worst_month_histograms(self, bins: int = 40) -> DataFrame:
        """Build worst-month and reference histograms of the top drifted features without rescanning the trips."""
        unpivoted_counts = (
            self.counts.filter(
                self.is_worst() & F.col("feature").isin(self.worst_features)
            )
            .withColumnsRenamed({"n_ref": "reference", "n_cur": "current"})
            .unpivot(
                [self.period, "feature", "value"], ["reference", "current"], "side", "n"
            )
        )
        return histogram(
            unpivoted_counts.filter("n > 0"), bins, [self.period, "feature", "side"]
        )

    def is_worst(self) -> Column:
        return F.col(self.period).eqNullSafe(self.worst_month)


def build_monthly_drift_records(
    trips: DataFrame, reference_month: str = REFERENCE_MONTH
) -> DataFrame:
    """Return one row per monthly file, with each monitored feature's drift metrics pivoted into columns."""
    current = clean_for_monitoring(trips, keep=[FILE_MONTH])
    drift_stats = measure_drift(
        _reference_trips(trips, reference_month), current, WATCHED_FEATURES, FILE_MONTH
    )
    agg_exprs = [
        f"'drift-eval-' || {FILE_MONTH} AS run_name",
        f"try_cast(substring({FILE_MONTH}, 6, 2) AS INT) AS month_num",
        "max(n_cur) AS n_trips",
        *(
            f"max({metric}) FILTER (WHERE feature = '{feature}') AS {metric}_{feature}"
            for feature in WATCHED_FEATURES
            for metric in LOGGED_METRICS
        ),
        _COUNT_DRIFTED,
    ]
    return (
        feature_report(drift_stats, [FILE_MONTH])
        .groupBy(FILE_MONTH)
        .agg(*map(F.expr, agg_exprs))
    )


def _monitoring_run(month: str, metrics: dict) -> Run:
    return Run(
        f"drift-eval-{month}",
        "drift",
        {"evaluation_month": month},
        metrics,
        tags=("drift-monitoring", month),
    )


def record_to_run(record: Row) -> Run:
    metrics = {
        name: value
        for name, value in record.asDict().items()
        if name not in (FILE_MONTH, "run_name")
    }
    return _monitoring_run(record[FILE_MONTH], metrics)
