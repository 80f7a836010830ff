"""Read and write the zone lookup and its coordinate tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import layout
from farelens.functions.missing import text_or_null, text_or_unknown
from farelens.operators.ordering import with_rank
from farelens.schema import TABLES, to_ddl
from farelens.session import run_concurrently
from farelens.sources.tables import read_table
from farelens.workspace import MissingInputError, Workspace

# Standard CSV options that round-trip quotes, commas, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_zone_csv(workspace: Workspace, zones: DataFrame) -> None:
    writer = (
        zones.select(*TABLES["zones"]).write.mode("overwrite").options(**CSV_OPTIONS)
    )
    writer.csv(workspace.path(layout.ZONE_LOOKUP))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES["zones"])).options(**CSV_OPTIONS).csv(path)


class ZoneTables(NamedTuple):
    """The zone lookup, exact zone coordinates where available, and borough centroids as a fallback."""

    zones: DataFrame
    points: DataFrame
    centroids: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ZoneTables":
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("zones", "zone_points", "borough_centroids")
            )
        )

    @classmethod
    def load(cls, workspace: Workspace) -> "ZoneTables":
        """Load the snapshot saved with the features, so that serving uses the same zones as training."""
        if not workspace.has(layout.ZONE_LOOKUP):
            raise MissingInputError(
                f"No zone lookup at {workspace.path(layout.ZONE_LOOKUP)}"
            )
        zones = read_zone_csv(workspace.spark, workspace.path(layout.ZONE_LOOKUP))
        return cls(
            zones,
            workspace.read(layout.ZONE_POINTS),
            workspace.read(layout.BOROUGH_CENTROIDS),
        )

    def save(self, workspace: Workspace) -> None:
        writes = [
            partial(write_zone_csv, workspace, self.zones),
            partial(workspace.write, layout.ZONE_POINTS, self.points),
            partial(workspace.write, layout.BOROUGH_CENTROIDS, self.centroids),
        ]
        run_concurrently(workspace.spark, writes)


def build_pick_list(zones: DataFrame) -> DataFrame:
    """Build the rider-facing zone list, ranked by the "borough - name" display name."""
    display_zones = zones.select(
        "locationid",
        text_or_unknown("borough").alias("borough"),
        text_or_unknown("zone_name").alias("zone_name"),
        text_or_null("service_zone").alias("service_zone"),
    ).withColumn("display_name", F.concat_ws(" - ", "borough", "zone_name"))
    ranked = with_rank(
        display_zones, [], ["display_name", "locationid"], "list_position"
    )
    return ranked.select(*display_zones.columns, F.col("list_position").cast("int"))
