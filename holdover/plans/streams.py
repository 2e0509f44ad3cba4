"""Streaming jobs that each process all available data in their source table, then stop.

Rerunning a job with the same ``output`` resumes it and processes only new data.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdover.jobs.training import train_and_publish
from holdover.operators.windows import TickWindows
from holdover.parallel import run_in_parallel
from holdover.schedule import Schedule
from holdover.sources.tables import Tables
from holdover.storage.workspace import work_folder
from holdover.streaming.arrivals import SnapshotWindows, VersionLog
from holdover.streaming.blocklist import BlocklistFilter
from holdover.streaming.counters import UnitsPerVersion
from holdover.streaming.pricing import (
    FrequentMisses,
    UnmatchedRequestRetries,
    PricedRequests,
    RevenuePerTick,
    TitledRequests,
    TopSkus,
)
from holdover.streaming.scoring import AcceptanceScores, SuppliedModelScores
from holdover.streaming.valuation import PositionValues

MAX_RETRY_TICKS = 8
RETRAINING_TIMES = tuple(datetime(2024, 3, 4, hour, tzinfo=UTC) for hour in (6, 10, 17))


def stream_enrich_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price each request once using the price list active at its tick, and return the output table."""
    return (
        PricedRequests(Tables(spark, data_dir), output or work_folder(spark, "priced"))
        .drain()
        .result()
    )


def multi_feed_enrich_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each request with a price and a title from two independent feeds, plus each feed's version."""
    return (
        TitledRequests(Tables(spark, data_dir), output or work_folder(spark, "titled"))
        .drain()
        .result()
    )


def blocklist_filter_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deliveries that pass all blocklists. Blocked deliveries are written to a separate directory."""
    return (
        BlocklistFilter(
            Tables(spark, data_dir), output or work_folder(spark, "screened")
        )
        .drain()
        .passed.read()
    )


def revenue_per_tick_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute request count, revenue and cumulative revenue per price feed, tick and category."""
    return (
        RevenuePerTick(Tables(spark, data_dir), output or work_folder(spark, "revenue"))
        .drain()
        .result()
    )


def top_skus_window_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each feed's top ten SKUs by revenue at every tick, over a sliding window of four ticks."""
    job = TopSkus(Tables(spark, data_dir), output or work_folder(spark, "top-skus"))
    return job.drain().result(TickWindows(length=4), n=10)


def running_units_per_version_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum requested units per SKU and tick, with a running total that resets on each new price list version."""
    return (
        UnitsPerVersion(Tables(spark, data_dir), output or work_folder(spark, "units"))
        .drain()
        .result()
    )


def revalue_totals_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Value cumulative requested units at each tick's active prices, and report the change due to repricing."""
    return (
        PositionValues(
            Tables(spark, data_dir), output or work_folder(spark, "positions")
        )
        .drain()
        .result()
    )


def retry_unmatched_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry requests with unmatched SKUs, pricing those whose SKU appears in a version within eight ticks."""
    job = UnmatchedRequestRetries(
        Tables(spark, data_dir), output or work_folder(spark, "parked"), MAX_RETRY_TICKS
    )
    return job.drain().result()


def approx_frequent_misses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find SKUs that cause at least 1% of a feed's lookup misses, as candidates to add to the price list."""
    job = FrequentMisses(
        Tables(spark, data_dir), output or work_folder(spark, "misses")
    )
    return job.drain().result(min_share=0.01)


def score_with_model_in_force(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each request using the supplied model weights active at its tick."""
    return (
        SuppliedModelScores(
            Tables(spark, data_dir), output or work_folder(spark, "scores")
        )
        .drain()
        .result()
    )


def arrival_log_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the version table for all feeds from arrival notifications instead of directory listings."""
    return (
        VersionLog(Tables(spark, data_dir), output or work_folder(spark, "version-log"))
        .drain()
        .result()
    )


def sliding_snapshot_window(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each SKU's price range and mean over a twelve-tick snapshot window that slides by six ticks."""
    windows = TickWindows(length=12, step=6)
    job = SnapshotWindows(
        Tables(spark, data_dir), output or work_folder(spark, "windows"), windows
    )
    return job.drain().close_windows()


def retrain_publish_and_score(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = RETRAINING_TIMES
) -> DataFrame:
    """Retrain the acceptance model during the day, and score each request with the model active at its tick.

    ``times`` must be sorted and aligned to whole minutes. Models are published as files to a
    watched directory, the same way as an externally supplied table.
    """
    tables = Tables(spark, data_dir)
    work_dir = work_folder(spark, "acceptance")
    times_ms = [int(time.timestamp()) * 1000 for time in times]
    models_dir = f"{work_dir}/models"
    train = partial(train_and_publish, tables.read("requests"), models_dir)
    run_in_parallel(
        spark,
        [
            partial(train, model_number, at_ms)
            for model_number, at_ms in enumerate(times_ms, 1)
        ],
    )
    schedule = Schedule(slide_ms=60_000, start_ms=times_ms[0] - 60_000)
    return (
        AcceptanceScores(tables, f"{work_dir}/scoring", models_dir, schedule)
        .drain()
        .result()
    )
