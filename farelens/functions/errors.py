"""Error metrics that compare predicted and actual values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percentage errors are undefined for refunds and unstable near zero, so actual values below this are excluded.
MIN_PERCENT_ERROR_DENOMINATOR = 1.0


def absolute_error(
    actual_col: str = "actual", predicted_col: str = "predicted"
) -> Column:
    return F.expr(f"abs({actual_col} - {predicted_col})")


def percent_error(actual_col: str = "actual", error_col: str = "abs_error") -> Column:
    return F.expr(
        f"IF({actual_col} >= {MIN_PERCENT_ERROR_DENOMINATOR}D, 100 * {error_col} / {actual_col}, NULL)"
    )


def error_metrics(
    actual_col: str = "actual", error_col: str = "abs_error"
) -> list[Column]:
    """Return expressions that aggregate absolute errors into `n_trips`, `rmse`, `mae` and `mape`."""
    return [
        F.expr(f"count({error_col}) AS n_trips"),
        F.expr(f"sqrt(avg({error_col} * {error_col})) AS rmse"),
        F.expr(f"avg({error_col}) AS mae"),
        F.avg(percent_error(actual_col, error_col)).alias("mape"),
    ]
