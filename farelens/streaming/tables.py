"""Tables written incrementally by micro-batches. Committed data is immutable, so readers always see a complete table.

Writes are idempotent: a replayed batch yields the same rows, so it is skipped if committed, or else rewritten to a
location that is not yet visible to readers.
"""

import math
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.workspace import Workspace

ROWS_PER_RANGE = 2_000_000
PARTS_PER_RANGE = 8


@dataclass(frozen=True)
class VersionedTable:
    """A small table stored as one full snapshot directory per batch ID. Reads return the latest complete version."""

    workspace: Workspace
    location: str
    schema: str | StructType

    def publish(self, batch_id: int, df: DataFrame) -> DataFrame:
        if not self.workspace.has(f"{self.location}/{batch_id}"):
            self.workspace.write(f"{self.location}/{batch_id}", df)
        return self.version(batch_id)

    def version(self, batch_id: int) -> DataFrame:
        """Read the table as of `batch_id`. The result is empty before the first batch."""
        return self.workspace.read_or_empty(f"{self.location}/{batch_id}", self.schema)

    def read(self) -> DataFrame:
        versions = self.workspace.versions(self.location)
        return self.version(
            next(
                (
                    version
                    for version in versions
                    if self.workspace.has(f"{self.location}/{version}")
                ),
                -1,
            )
        )


@dataclass
class _KeyRange:
    """A key range from `low` (inclusive) to the next range's `low` (exclusive), with its data directories."""

    low: float
    n_rows: int = 0
    parts: list[str] = field(default_factory=list)


def _parse_key_ranges(index: dict | None) -> list[_KeyRange]:
    return [_KeyRange(**entry) for entry in index["ranges"]] if index else []


@dataclass(frozen=True)
class RangePartitionedStore:
    """A state store alternative for rows that must be retained indefinitely, range-partitioned by an integer key.

    A batch reads only the ranges containing its keys, so a late key costs one range scan regardless of history size.
    A range is compacted when it has too many parts, and split when it has too many rows. Each batch commits by
    writing an index of the ranges and their parts; parts not referenced by any later index may be deleted.
    """

    workspace: Workspace
    location: str
    schema: str
    key: str

    def read(self) -> DataFrame:
        return self._rows_of(
            _parse_key_ranges(self.workspace.newest_json(f"{self.location}/index"))
        )

    def earlier_rows(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the rows from batches before `batch_id` that match `keys`."""
        if not (ranges := self._index(batch_id - 1)):
            return self._rows_of([])
        matching_ranges = [
            ranges[range_id] for range_id in self._sizes(self._placed(keys, ranges))
        ]
        return self._rows_of(matching_ranges).join(keys, self.key, "left_semi")

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch to the store. `df` is evaluated several times and should be cached."""
        if self._index(batch_id):
            return
        ranges = self._index(batch_id - 1) or [_KeyRange(-math.inf)]
        ranges_to_rewrite, oversized_counts = [], {}
        for range_id, n_new in self._sizes(self._placed(df, ranges)).items():
            key_range = ranges[range_id]
            if key_range.n_rows + n_new > ROWS_PER_RANGE:
                oversized_counts[range_id] = key_range.n_rows + n_new
            if range_id in oversized_counts or len(key_range.parts) >= PARTS_PER_RANGE:
                ranges_to_rewrite.append(key_range)
                ranges[range_id] = _KeyRange(key_range.low)
        df = df.unionByName(self._rows_of(ranges_to_rewrite))
        if oversized_counts:
            split_points = self._cuts(self._placed(df, ranges), oversized_counts) - {
                r.low for r in ranges
            }
            ranges = sorted(
                [*ranges, *map(_KeyRange, split_points)], key=lambda r: r.low
            )

        batch_dir = f"{self.location}/parts/{batch_id}"
        sorted_df = (
            self._placed(df, ranges)
            .hint("rebalance", "_range")
            .sortWithinPartitions("_range", self.key)
        )
        for range_id, n_rows in self._sizes(
            self.workspace.write(batch_dir, sorted_df, "_range")
        ).items():
            ranges[range_id].n_rows += n_rows
            ranges[range_id].parts.append(f"{batch_dir}/_range={range_id}")
        self.workspace.write_json(
            f"{self.location}/index/{batch_id}", {"ranges": list(map(asdict, ranges))}
        )

    def _cuts(self, bucketed_df: DataFrame, row_counts: dict[int, int]) -> set[float]:
        """Return split points that divide the ranges in `row_counts` (keyed by range ID) into half-full ranges."""
        n_subranges = math.ceil(2 * sum(row_counts.values()) / ROWS_PER_RANGE)
        probabilities = [i / n_subranges for i in range(1, n_subranges)]
        return set(
            bucketed_df.filter(F.col("_range").isin(*row_counts)).approxQuantile(
                self.key, probabilities, 0.1 / n_subranges
            )
        )

    def _index(self, batch_id: int) -> list[_KeyRange]:
        return _parse_key_ranges(
            self.workspace.read_json(f"{self.location}/index/{batch_id}")
        )

    def _placed(self, df: DataFrame, ranges: list[_KeyRange]) -> DataFrame:
        """Add a `_range` column with the ID of each row's key range."""
        if len(ranges) == 1:
            return df.withColumn("_range", F.lit(0))
        bucketizer = Bucketizer(
            splits=[*(r.low for r in ranges), math.inf],
            inputCol=self.key,
            outputCol="_range",
        )
        return bucketizer.transform(df).withColumn(
            "_range", F.col("_range").cast("int")
        )

    @staticmethod
    def _sizes(bucketed_df: DataFrame) -> dict[int, int]:
        return dict(bucketed_df.groupBy("_range").count().collect())

    def _rows_of(self, ranges: list[_KeyRange]) -> DataFrame:
        return self.workspace.read_parts(
            [part for r in ranges for part in r.parts], self.schema
        )
