"""Jobs that run inference with the served model and verify its deployment."""

from pyspark.sql import DataFrame, SparkSession

from farelens.schema import FILE_MONTH, ROW_ID
from farelens.serving.assets import verify_assets
from farelens.serving.quotes import Quoter
from farelens.serving.routes import build_route_map
from farelens.serving.scoring import TripScorer
from farelens.sources.tables import open_workspace, read_table
from farelens.sources.zones import ZoneTables


def quote_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quote each distinct fare request with the served model's prediction, floored at the minimum fare."""
    quoter = Quoter.from_workspace(
        open_workspace(spark, data_dir, output_dir), data_dir
    )
    return quoter.quote(
        read_table(spark, data_dir, "scoring_requests").distinct()
    ).drop("requested_at")


def score_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally score trips with the served model and return all of its entries in the prediction log.

    The log is the `predictions` table in the workspace's `data` directory.
    """
    scorer = TripScorer(open_workspace(spark, data_dir, output_dir), data_dir)
    trips = read_table(spark, data_dir, "trips")
    scorer.extend_log(trips)
    return trips.select(ROW_ID, FILE_MONTH).join(
        scorer.logged().select(ROW_ID, "model_name", "predicted"), ROW_ID
    )


def route_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone names, endpoint coordinates and midpoint of each requested route for plotting on a map."""
    return build_route_map(
        read_table(spark, data_dir, "scoring_requests"),
        ZoneTables.read(spark, data_dir),
    )


def verify_deployment_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the model each workspace would serve and check that its required assets exist."""
    return verify_assets(read_table(spark, data_dir, "asset_files"))
