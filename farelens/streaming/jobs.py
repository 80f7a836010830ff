"""Streaming jobs. Each resumes from its checkpoints in `output_dir` and returns its output table.

None of them uses a watermark: trips arrive weeks late, some timestamps are years ahead, and no row may be dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import layout
from farelens.drift.raw_features import WATCHED_COLUMNS, with_label
from farelens.evaluation.prediction_log import with_actual
from farelens.features import sets
from farelens.functions.numeric import double_literal
from farelens.models.prerequisites import ensure_champion, ensure_zone_lookup
from farelens.models.store import Predictor
from farelens.operators.joins import broadcast_if_small
from farelens.quality.cleaning import (
    clean_for_serving,
    clean_for_training,
    clean_train,
    get_cleaning_outcome,
)
from farelens.schema import FARE, FILE_MONTH, PICKUP
from farelens.scratch import cached
from farelens.serving.quotes import Quoter
from farelens.sources.tables import open_workspace, read_table
from farelens.sources.zones import ZoneTables
from farelens.streaming import stability
from farelens.streaming.error_ledger import ERRORS_TABLE, IncrementalErrorAggregator
from farelens.streaming.runtime import TriggerConfig, StreamJob
from farelens.streaming.tables import RangePartitionedStore
from farelens.workspace import Workspace

QUOTE_SCHEMA = """request_id bigint, requested_at timestamp_ntz, is_valid boolean,
                  pickup_at timestamp_ntz, tariff_fare double, quoted_fare double"""


def stream_serve_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append model features for incoming trips to a table, using the zones and scaler snapshotted on the first run."""
    job = StreamJob(
        open_workspace(spark, data_dir, output_dir), data_dir, "serve_features", pace
    )

    def save_assets(assets: Workspace) -> None:
        zones = ZoneTables.read(spark, data_dir)
        scaler_location = layout.scaler_file(layout.ENGINEERED)
        zones.save(assets)
        if job.workspace.read_json(scaler_location) is None:
            train_df = clean_train(read_table(spark, data_dir, "trips"))
            sets.fit_and_save_scaler(
                job.workspace, sets.engineered_set(zones), train_df
            )
        sets.load_scaler(job.workspace).save(assets, scaler_location)

    assets = job.fixed_assets(save_assets)
    feature_set = sets.engineered_set(ZoneTables.load(assets))
    scaler = sets.load_scaler(assets)
    job.append(
        scaler.transform(feature_set.derive(clean_for_serving(job.source("trips")))),
        "features",
    )
    return job.result("features")


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming trips that pass cleaning to a table, and maintain counts by rejection reason for the rest."""
    job = StreamJob(
        open_workspace(spark, data_dir, output_dir), data_dir, "clean_trips", pace
    )
    trips = job.source("trips")
    job.append(clean_for_training(trips), "kept")
    outcome_counts = trips.groupBy(
        FILE_MONTH, get_cleaning_outcome().alias("outcome")
    ).agg(F.expr("count(*) AS n_trips"))
    month_share = F.expr(f"n_trips / sum(n_trips) OVER (PARTITION BY {FILE_MONTH})")
    job.keep_current(
        outcome_counts, "outcomes", lambda df: df.withColumn("month_share", month_share)
    )
    return job.result("outcomes")


def stream_daily_label_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain trip counts and fare statistics per pickup date, against the training mean saved on the first run."""
    job = StreamJob(
        open_workspace(spark, data_dir, output_dir),
        data_dir,
        "daily_label_monitor",
        pace,
    )
    train_df = clean_train(read_table(spark, data_dir, "trips"))
    baseline = job.fixed_table(
        "baseline", lambda: train_df.selectExpr(f"avg({FARE}) AS mean")
    )
    ref_mean = double_literal(baseline.first()["mean"])
    daily_stats = (
        with_actual(job.source("trips").filter(F.col(PICKUP).isNotNull()))
        .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("n_trips"),
            F.avg("actual").alias("mean_fare"),
            F.min("actual").alias("min_fare"),
            F.max("actual").alias("max_fare"),
        )
    )
    comparison_columns = {
        "ref_mean": ref_mean,
        "mean_delta": F.col("mean_fare") - ref_mean,
    }
    job.keep_current(daily_stats, "days", lambda df: df.withColumns(comparison_columns))
    return job.result("days")


def stream_monthly_psi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the population stability index per file month, against training bins saved on the first run."""
    job = StreamJob(
        open_workspace(spark, data_dir, output_dir), data_dir, "monthly_psi", pace
    )
    columns = WATCHED_COLUMNS
    train_df = with_label(clean_train(read_table(spark, data_dir, "trips")))
    bins = broadcast_if_small(
        job.fixed_table(
            "reference_bins", partial(stability.reference_bins, train_df, columns)
        )
    )
    bin_counts = stability.compute_bin_counts(
        with_label(job.source("trips")), columns, bins
    )
    job.keep_current(
        bin_counts,
        "stability",
        partial(stability.stability_report, columns=columns, bins=bins),
    )
    return job.result("stability")


def stream_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join incoming predictions to incoming trips with no time bound, and maintain monthly error metrics."""
    job = StreamJob(
        open_workspace(spark, data_dir, output_dir), data_dir, "prediction_errors", pace
    )
    aggregator = IncrementalErrorAggregator(job)
    job.for_each_batch(
        aggregator.events(job.source("trips"), job.source("predictions")),
        ERRORS_TABLE,
        aggregator.book,
    )
    job.wait()
    return aggregator.errors.read()


def stream_fare_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a quote for each incoming request to a table, deduplicating requests however late they are resent.

    The model, scaler and zones are snapshotted on the first run. To serve a newer model, start in a new workspace.
    """
    job = StreamJob(
        open_workspace(spark, data_dir, output_dir), data_dir, "fare_quotes", pace
    )

    def save_assets(assets: Workspace) -> None:
        ensure_zone_lookup(job.workspace, data_dir)
        ZoneTables.load(job.workspace).save(assets)
        ensure_champion(job.workspace, data_dir).save(assets, "model")

    assets = job.fixed_assets(save_assets)
    quoter = Quoter(Predictor.load(assets, "model"), ZoneTables.load(assets))
    quote_store = RangePartitionedStore(
        job.workspace, job.location("quotes"), QUOTE_SCHEMA, "request_id"
    )

    def quote_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_quotes = quote_store.earlier_rows(
            batch_id, batch_df.select("request_id")
        )
        with cached(
            quoter.quote(
                batch_df.distinct().join(existing_quotes, "request_id", "left_anti")
            )
        ) as new_quotes:
            quote_store.add(batch_id, new_quotes)

    job.for_each_batch(job.source("scoring_requests"), "quotes", quote_batch)
    job.wait()
    return quote_store.read()
