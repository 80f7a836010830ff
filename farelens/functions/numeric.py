"""Numeric helpers shared by reports: ratios, literals, deterministic random draws and tail probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 5


def sql_double(value: float | None) -> str:
    """Format a number or None as a SQL DOUBLE expression without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def double_literal(value: float | None) -> Column:
    return F.expr(sql_double(value))


def percent_of(change: Column, base: Column) -> Column:
    """Return `change` as a percentage of `base`, or 0 if `base` is 0."""
    return F.when(base == 0, 0.0).otherwise(100 * change / base)


def uniform_draw(seed: int, *keys: str | Column, purpose: str | None = None) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across retries and repartitioning.

    Draws with different `purpose` values are independent, even for the same rows and seed.
    """
    hashed = F.xxhash64(*keys, F.lit(seed).cast("long"), F.lit(purpose).cast("string"))
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def kolmogorov_sf(statistic: str) -> Column:
    """Evaluate the survival function of the Kolmogorov distribution at a scaled two-sample statistic.

    The distribution has two series expansions. The first converges to double precision within five terms for
    values below 1, and the second does so for values of 1 and above.
    """
    terms = range(1, SERIES_TERMS + 1)
    squared = f"pow({statistic}, 2)"
    small_x_series = " + ".join(
        f"exp(-{(2 * k - 1) ** 2} * pi() * pi() / (8 * {squared}))" for k in terms
    )
    large_x_series = " + ".join(
        f"{2 * (-1) ** (k - 1)} * exp(-{2 * k * k} * {squared})" for k in terms
    )
    return F.expr(f"""CASE WHEN {statistic} < 0.1D THEN 1D
                 WHEN {statistic} < 1 THEN 1 - sqrt(2 * pi()) / {statistic} * ({small_x_series})
                 ELSE {large_x_series} END""")
