"""Compute the population stability index (PSI) of streaming data against precomputed reference bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.drift.raw_features import PSI_MODERATE, PSI_SIGNIFICANT
from farelens.operators.distributions import (
    with_cumulative_counts,
    replace_positions_with_names,
    stack_columns,
    value_counts,
)
from farelens.operators.joins import broadcast_if_small
from farelens.operators.two_sample import (
    PSI_BINS,
    decile_bin,
    decile_edges,
    stability_index,
)
from farelens.schema import FILE_MONTH

_COUNTS_BY_BIN = "map_from_entries(collect_list(struct(bin_no, n)))"
_DRIFT_LEVEL = f"""CASE WHEN psi < {PSI_MODERATE}D THEN 'none'
                  WHEN psi > {PSI_SIGNIFICANT}D THEN 'significant' ELSE 'moderate' END"""


def reference_bins(reference: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-empty column `position`, with its decile `edges`, per-bin counts and total count."""
    counts = with_cumulative_counts(
        value_counts(stack_columns(reference, columns), "value", ["position"]),
        ["position"],
    )
    edges = broadcast_if_small(
        counts.groupBy("position").agg(decile_edges("n").alias("edges"))
    )
    return (
        counts.join(edges, "position")
        .groupBy("position", "edges", decile_bin().alias("bin_no"))
        .agg(F.expr("sum(n) AS n"))
        .groupBy("position", "edges")
        .agg(F.expr(f"{_COUNTS_BY_BIN} AS ref_counts"), F.expr("sum(n) AS n_ref_total"))
    )


def compute_bin_counts(
    trips: DataFrame, columns: Sequence[str], bins: DataFrame
) -> DataFrame:
    """Count values per file month, column and bin. These counts are the only state the streaming query keeps."""
    values = stack_columns(trips, columns, [FILE_MONTH]).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    binned = values.join(bins.select("position", "edges"), "position").withColumn(
        "bin_no", decile_bin()
    )
    return binned.groupBy(FILE_MONTH, "position", "bin_no").agg(F.expr("count(*) AS n"))


def stability_report(
    counts: DataFrame, columns: Sequence[str], bins: DataFrame
) -> DataFrame:
    """Return the value count, out-of-range count, PSI and drift level per file month and feature."""
    monthly_psi = (
        counts.groupBy(FILE_MONTH, "position")
        .agg(F.expr(f"{_COUNTS_BY_BIN} AS cur_counts"), F.expr("sum(n) AS n_cur_total"))
        .join(bins, "position")
        .selectExpr(
            "*",
            "size(edges) AS n_edges",
            f"explode(sequence(-1, {PSI_BINS - 1})) AS bin_no",
        )
        .selectExpr(
            "*",
            "coalesce(ref_counts[bin_no], 0) AS n_ref",
            "coalesce(cur_counts[bin_no], 0) AS n_cur",
        )
        .groupBy(FILE_MONTH, "position")
        .agg(
            F.expr("sum(n_cur) AS n_values"),
            F.expr("sum(IF(bin_no < 0, n_cur, 0)) AS n_outside"),
            F.round(stability_index(), 6).alias("psi"),
        )
    )
    feature_psi = replace_positions_with_names(monthly_psi, columns, "feature")
    return feature_psi.selectExpr(
        FILE_MONTH,
        "feature",
        "n_values",
        "n_outside",
        "psi",
        f"{_DRIFT_LEVEL} AS drift_level",
    )
