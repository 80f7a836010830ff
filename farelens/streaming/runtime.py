"""Run streaming queries with exactly-once output across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelens.files import SUCCESS_MARKER
from farelens.scratch import cached
from farelens.sources.tables import stream_table
from farelens.streaming.tables import VersionedTable
from farelens.workspace import Workspace

# Running totals have one row per day or bin, so a few state store partitions are enough at any input volume.
TOTALS_PARTITIONS = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an `interval` (e.g. "1 minute"), a query processes all available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """Manages a job's streaming queries. Their tables and checkpoints share a directory that restarts resume from."""

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        name: str,
        trigger_config: TriggerConfig,
    ):
        self.workspace = workspace
        self._data_dir = data_dir
        self._name = name
        self._pace = trigger_config
        self._queries: list[StreamingQuery] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def location(self, output_name: str) -> str:
        return f"streams/{self._name}/{output_name}"

    def source(self, table_name: str) -> DataFrame:
        return stream_table(
            self.workspace.spark, self._data_dir, table_name, self._pace.files_per_batch
        )

    def fixed_table(
        self, output_name: str, build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a static table that is built on the first run and reused unchanged after restarts."""
        location = self.location(output_name)
        if self.workspace.has(location):
            return self.workspace.read(location)
        return self.workspace.write(location, build_table())

    def fixed_assets(self, save_assets: Callable[[Workspace], None]) -> Workspace:
        """Return the job's snapshot of its serving assets. `save_assets` populates it on the first run only."""
        location = self.location("assets")
        assets = Workspace(
            self.workspace.spark, self.workspace.path(location), self.workspace.origin
        )
        if not self.workspace.has(location):
            save_assets(assets)
            assets.files.write_text(assets.path(SUCCESS_MARKER), "")
        return assets

    def append(self, stream_df: DataFrame, output_name: str) -> None:
        """Append to a Parquet table. The file sink's commit log provides exactly-once semantics."""
        self._readers[output_name] = partial(
            self.workspace.read_or_empty, self.location(output_name), stream_df.schema
        )
        path = self.workspace.path(self.location(output_name))
        self._start(
            stream_df.writeStream.format("parquet").option("path", path), output_name
        )

    def keep_current(
        self,
        agg_df: DataFrame,
        output_name: str,
        build_report: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Build a report from a small streaming aggregate and publish a new version after each micro-batch."""
        table = VersionedTable(
            self.workspace, self.location(output_name), build_report(agg_df).schema
        )

        def publish_report(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the aggregate first so that state is committed regardless of what the report reads.
            with cached(batch_df):
                batch_df.count()
                table.publish(batch_id, build_report(batch_df))

        self._readers[output_name] = table.read
        # A streaming query captures the session config at start and keeps it, so the override can be reverted.
        conf = self.workspace.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, TOTALS_PARTITIONS)
        try:
            self._start(
                agg_df.writeStream.outputMode("complete").foreachBatch(publish_report),
                output_name,
            )
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_name: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Start a `foreachBatch` query. `handler` must be idempotent when a batch is replayed with the same ID."""
        self._start(stream_df.writeStream.foreachBatch(handler), output_name)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while self._queries:
                self._queries = [
                    query for query in self._queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def result(self, output_name: str) -> DataFrame:
        """Wait for all queries to terminate, then read a table written by `append` or `keep_current`."""
        self.wait()
        return self._readers[output_name]()

    def _start(self, writer: DataStreamWriter, output_name: str) -> None:
        interval = self._pace.interval
        configured_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        checkpoint_path = self.workspace.path(
            self.location(f"checkpoints/{output_name}")
        )
        self._queries.append(
            configured_writer.option("checkpointLocation", checkpoint_path).start()
        )
