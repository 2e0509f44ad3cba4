"""Reports on version contents, serving history and retention."""

from pyspark.sql import DataFrame, SparkSession

from holdover.frames import explode_longs
from holdover.operators import retention, serving
from holdover.plans.prices import PriceFeeds
from holdover.sources.tables import Tables

AS_OF_MINUTES = (5, 360, 730, 1_080)


def version_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that make up each version of each feed."""
    return Tables(spark, data_dir).history().manifest


def version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's active version (the tick that published it) and the number of idle ticks since."""
    return (
        Tables(spark, data_dir)
        .history()
        .timeline.selectExpr("*", "tick - version AS idle_ticks")
    )


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and total price of the active price list at every tick, forward-filling idle ticks."""
    prices = PriceFeeds(spark, data_dir)
    version_stats = serving.aggregate_by_version(
        prices.history,
        prices.snapshots,
        n_rows="count(*)",
        n_skus="count(DISTINCT sku)",
        total_price="cast(sum(price) AS decimal(38, 2))",
    )
    return serving.forward_fill_ticks(version_stats).selectExpr(
        "feed_id",
        "tick",
        "version",
        "tick != version AS carried",
        "n_rows",
        "n_skus",
        "total_price",
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new entries and the number of records served at each tick of the price feeds."""
    prices = PriceFeeds(spark, data_dir)
    return serving.build_tick_report(prices.history, prices.records)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's price records as of four points in time, given in minutes from its clock origin."""
    prices = PriceFeeds(spark, data_dir)
    as_of_times = prices.history.feeds.withColumn(
        "as_of_minutes", explode_longs(AS_OF_MINUTES)
    ).selectExpr("feed_id", "as_of_minutes", "zero_ms + 60000 * as_of_minutes AS at_ms")
    return serving.get_snapshots_as_of(
        prices.history, prices.records, as_of_times
    ).select(
        "as_of_minutes",
        "feed_id",
        "tick",
        "version",
        "entry_id",
        "line_no",
        "sku",
        "price",
    )


def empty_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each feed served an empty snapshot after startup, and how many requests were affected."""
    tables = Tables(spark, data_dir)
    return serving.compute_bootstrap_periods(tables.history(), tables.read("requests"))


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's maximum age and the requests that were served data over two hours old."""
    tables = Tables(spark, data_dir)
    return serving.compute_staleness(
        tables.history(), tables.read("requests"), max_age_ms=2 * 3_600_000
    )


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each version is released, both with no downstream window and with a 12-tick window."""
    return retention.compute_release_schedule(
        Tables(spark, data_dir).history(), windows_ticks=(0, 12)
    )


def deletable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that can be deleted from the watched directories to keep their listings small."""
    return retention.find_deletable_entries(Tables(spark, data_dir).history())
