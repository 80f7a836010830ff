"""Standard scaling for named DataFrame columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.numeric import sql_double
from farelens.session import create_local_df
from farelens.workspace import MissingInputError, Workspace


@dataclass(frozen=True)
class Scaler:
    """Mean and scale per column. The scale is the population standard deviation, or 1 for a constant column."""

    n_rows: int
    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit all columns in one pass. A constant column uses its value as the mean, so it scales to exactly 0."""
        stat_exprs = (
            f"IF(min({name}) = max({name}), array(min({name}), 1D), array(avg({name}), stddev_pop({name}))) AS {name}"
            for name in columns
        )
        stats = df.selectExpr("count(*) AS n_rows", *stat_exprs).first()
        means = {name: stats[name][0] for name in columns}
        scales = {name: stats[name][1] for name in columns}
        return cls(stats.n_rows, means, scales)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "Scaler":
        state = workspace.read_json(name)
        if state is None:
            raise MissingInputError(f"No scaler at {workspace.path(name)}")
        return cls(state["n_rows"], state["means"], state["scales"])

    def save(self, workspace: Workspace, name: str) -> None:
        workspace.write_json(name, asdict(self) | {"origin": workspace.origin})

    @staticmethod
    def is_current(workspace: Workspace, name: str) -> bool:
        """Return whether a saved scaler exists and came from a run on the same data as the current run."""
        return (workspace.read_json(name) or {}).get("origin") == workspace.origin

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values, leaving other columns unchanged."""
        return df.selectExpr(
            *(
                (
                    f"({name} - {sql_double(self.means[name])}) / {sql_double(self.scales[name])} AS {name}"
                    if name in self.means
                    else f"`{name}`"
                )
                for name in df.columns
            )
        )

    def take_over(self, df: DataFrame, previous_scaler: "Scaler") -> DataFrame:
        """Rescale `df` by inverting the transform of `previous_scaler` and applying this scaler."""
        if previous_scaler == self:
            return df
        unscaled_columns = {
            name: F.expr(
                f"{name} * {sql_double(previous_scaler.scales[name])} + {sql_double(mean)}"
            )
            for name, mean in previous_scaler.means.items()
        }
        return self.transform(df.withColumns(unscaled_columns))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per column, or an empty DataFrame if the scaler was fitted on no rows."""
        rows = [
            (name, self.n_rows, mean, self.scales[name])
            for name, mean in self.means.items()
            if self.n_rows
        ]
        return create_local_df(
            spark,
            rows,
            "feature string, n_rows bigint, mean_value double, scale_value double",
        )
