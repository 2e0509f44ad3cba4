"""Approximate reports that scan their input once and shuffle only sketches."""

from pyspark.sql import DataFrame, SparkSession

from holdover.operators import membership, sketches
from holdover.operators.history import VERSION_KEY
from holdover.plans.prices import PriceFeeds
from holdover.sources.tables import Tables
from holdover.storage.table import StoredTable, every_part
from holdover.storage.workspace import work_folder


def approx_visitors_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visitors served by each price version, individually and cumulatively."""
    prices = PriceFeeds(spark, data_dir)
    counts = sketches.approx_distinct_per_version(
        prices.history.in_force(prices.deliveries), "visitor_id"
    )
    return counts.selectExpr(
        *VERSION_KEY,
        "n_rows AS n_deliveries",
        "n_distinct AS visitors",
        "n_distinct_so_far AS visitors_so_far"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per version, to help detect shifted or mis-scaled prices."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    price_stats = sketches.approx_quantiles(
        PriceFeeds(spark, data_dir).snapshots, VERSION_KEY, "price", quantiles
    )
    return price_stats.selectExpr(*VERSION_KEY, "n_values AS n_prices", *quantiles)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from entry modification to visibility, to size each feed's remember duration."""
    entries = Tables(spark, data_dir).history().judged.filter("verdict != 'filtered'")
    lags = entries.selectExpr("feed_id", "greatest(0, visible_ms - mtime_ms) AS lag_ms")
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    lag_stats = sketches.approx_quantiles(lags, ["feed_id"], "lag_ms", quantiles)
    return lag_stats.selectExpr(
        "feed_id", "n_values AS n_entries", "max_value AS max_lag_ms", *quantiles
    )


def approx_version_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of (sku, price) pairs shared by any two versions of a feed, to measure churn."""
    return sketches.version_overlap(
        PriceFeeds(spark, data_dir).snapshots, ["sku", "price"]
    )


def snapshot_membership_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of each version's SKUs, and check requests for membership using only the filters."""
    prices = PriceFeeds(spark, data_dir)
    filter_table = StoredTable(spark, output or work_folder(spark, "sku-filters"))
    filter_table.commit(
        membership.build_bloom_filters(prices.history, prices.snapshots, "sku"),
        drop=every_part,
    )
    requests = prices.history.in_force(prices.deliveries).select(
        "request_id", *VERSION_KEY, "sku"
    )
    return membership.probe_bloom_filters(
        prices.history, requests, filter_table.read(), "sku", fact_id="request_id"
    )
