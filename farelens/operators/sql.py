"""DuckDB equivalents of the statistical operators, used to build each package's reference queries."""


def percentile(column: str, quantile: float | str) -> str:
    """Return an aggregate expression for the interpolated percentile, exact when the two adjacent values are equal."""
    position = f"((count({column}) - 1) * {quantile})"
    sorted_values = f"list_sort(list({column}) FILTER ({column} IS NOT NULL))"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position}))::DOUBLE)"


def histogram(
    query: str, bins: int, low: str = "min(x) OVER own", high: str = "max(x) OVER own"
) -> str:
    """Return a subquery that computes an equal-width histogram of `x` for each group `g` in `query`."""
    return f"""(
    WITH spans AS (
        SELECT g, x, {low} AS smallest, {high} AS largest
        FROM ({query}) WHERE x IS NOT NULL WINDOW own AS (PARTITION BY g)
    ), binned AS (
        SELECT g, if(smallest = largest, smallest - 0.5, smallest) AS origin,
               (if(smallest = largest, largest + 0.5, largest) - origin) / {bins} AS bin_width,
               least(floor((x - origin) / bin_width), {bins - 1})::INT AS bin_no
        FROM spans
    ), all_bins AS (
        SELECT *, unnest(range({bins}))::INT AS bin_no
        FROM (SELECT g, origin, bin_width, count(*) AS total FROM binned GROUP BY ALL)
    )
    SELECT g, bin_no, origin + bin_no * bin_width AS bin_left, bin_width, coalesce(n, 0) AS n_trips,
           n_trips / (total * bin_width) AS density
    FROM all_bins LEFT JOIN (SELECT g, bin_no, count(*) AS n FROM binned GROUP BY ALL) USING (g, bin_no))"""


def distribution_gaps(query: str) -> str:
    """Return a subquery with the reference (`p`) and current (`q`) proportions and their CDF gap per `g` and `x`.

    The `is_ref` column of `query` marks the reference rows.
    """
    return f"""(
    SELECT g, x, a / sum(a) OVER whole AS p, b / sum(b) OVER whole AS q, lead(x) OVER upto - x AS step,
           abs(sum(a) OVER upto / sum(a) OVER whole - sum(b) OVER upto / sum(b) OVER whole) AS gap
    FROM (SELECT g, x, count(*) FILTER (is_ref) AS a, count(*) FILTER (NOT is_ref) AS b FROM ({query}) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY g), upto AS (PARTITION BY g ORDER BY x))"""


def stability_tests(query: str) -> str:
    """Return a subquery with the population stability index (PSI) and Kolmogorov-Smirnov test per group `g`.

    Both compare `x` between the reference (`is_ref`) and current rows of `query`.
    """
    deciles = ", ".join(percentile("x", decile / 10) for decile in range(11))
    return f"""(
    WITH observed AS MATERIALIZED (SELECT * FROM ({query}) WHERE x IS NOT NULL),
    edges AS (SELECT g, list_sort(list_distinct([{deciles}])) AS edges FROM observed WHERE is_ref GROUP BY g),
    sizes AS (
        SELECT g, count(*) FILTER (is_ref) AS n_ref, count(*) FILTER (NOT is_ref) AS n_cur,
               avg(x) FILTER (is_ref) AS ref_mean, avg(x) FILTER (NOT is_ref) AS cur_mean,
               count(*) FILTER (x < edges[1] OR x > edges[-1]) AS n_outside, any_value(len(edges)) AS n_edges
        FROM observed JOIN edges USING (g) GROUP BY g
    ), shares AS (
        SELECT g, count(*) FILTER (is_ref) / (n_ref + 1e-8) + 1e-8 AS p,
               count(*) FILTER (NOT is_ref) / (n_cur + 1e-8) + 1e-8 AS q
        FROM observed JOIN edges USING (g) JOIN sizes USING (g) WHERE x BETWEEN edges[1] AND edges[-1]
        GROUP BY g, n_ref, n_cur, least(len(list_filter(edges, lambda edge: edge <= x)), len(edges) - 1)
    ), indexes AS (SELECT g, sum((q - p) * ln(q / p)) AS total FROM shares GROUP BY g),
    gaps AS (SELECT g, max(gap) AS ks FROM {distribution_gaps("FROM observed")} GROUP BY g)
    SELECT sizes.*, if(n_edges < 3, 0, total) AS psi, ks, ks * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS z,
           if(z < 0.05, 1, list_sum([2 * (-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 200)])) AS pvalue,
           psi > 0.2 OR pvalue < 0.05 AS drifted
    FROM sizes JOIN indexes USING (g) JOIN gaps USING (g) WHERE n_cur > 0)"""
