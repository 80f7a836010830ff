"""The workspace directory where jobs store their tables, scalers, models, reports and logs."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.files import FileSystemClient
from farelens.scratch import new_scratch_path
from farelens.session import create_local_df, run_concurrently

_MARKER = "_FARELENS_WORKSPACE"
_ORIGIN = "_origin.json"
# Downstream jobs reuse tables under these prefixes instead of recomputing them.
_REUSABLE_PREFIXES = ("processed/", "features/")


class MissingInputError(FileNotFoundError):
    """Raised when a required output of an upstream job is missing."""


class StaleInputError(MissingInputError):
    """Raised when a required input exists but was built from data that would invalidate the job's result."""


class Workspace:
    """Named outputs below one root. Without a root, a new one is made in `spark.checkpoint.dir`.

    Writing an output replaces its earlier version. So that this can never hit anyone else's files, the root must
    be new, empty or an earlier workspace. `origin` describes the data that this run works from; it is recorded with
    the outputs that later runs may take over.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        origin: Mapping | None = None,
    ):
        self.spark = spark
        self.origin = dict(origin or {})
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "workspace")
        )
        self.files = FileSystemClient(spark, self.root)
        if not self.files.exists(self.path(_MARKER)):
            if self.files.children(self.root):
                raise FileExistsError(
                    f"{self.root} holds other files; choose a new folder or an earlier workspace"
                )
            self.files.write_text(self.path(_MARKER), "")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, *names: str) -> bool:
        """Return whether all the given tables were fully written."""
        return all(self.files.is_complete(self.path(name)) for name in names)

    def origin_of(self, name: str) -> dict | None:
        return self.read_json(f"{name}/{_ORIGIN}")

    def is_current(self, name: str) -> bool:
        """Return whether a table is complete and was built from this run's source data."""
        return self.origin_of(name) == self.origin

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingInputError(f"No complete table at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str | StructType) -> DataFrame:
        """Read an incrementally written table, or return an empty DataFrame if it does not exist yet."""
        return self.read_parts(
            [name] if self.files.exists(self.path(name)) else [], schema
        )

    def read_parts(self, names: Sequence[str], schema: str | StructType) -> DataFrame:
        """Read the given directories as one DataFrame, which is empty if none are given."""
        if not names:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.path, names))

    def versions(self, directory: str) -> list[int]:
        """List the version numbers in a directory, newest first."""
        return sorted(
            (
                int(name)
                for name in self.files.children(self.path(directory))
                if name.isdigit()
            ),
            reverse=True,
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.path(name), partitionBy=partition_by)
        if name.startswith(_REUSABLE_PREFIXES):
            self.write_json(f"{name}/{_ORIGIN}", self.origin)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        written_dfs = run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, written_dfs))

    def read_json(self, name: str) -> dict | None:
        """Read a JSON object, or return None if the file is missing, truncated or not a JSON object."""
        if not self.files.exists(self.path(name)):
            return None
        try:
            content = json.loads(self.files.read_text(self.path(name)))
        except ValueError:
            return None
        return content if isinstance(content, dict) else None

    def newest_json(self, directory: str) -> dict | None:
        """Read the latest fully written version from a directory of numbered JSON files."""
        return next(
            filter(
                None,
                (
                    self.read_json(f"{directory}/{version}")
                    for version in self.versions(directory)
                ),
            ),
            None,
        )

    def write_json(self, name: str, content: Mapping) -> None:
        self.files.write_text(self.path(name), json.dumps(content, indent=2))
