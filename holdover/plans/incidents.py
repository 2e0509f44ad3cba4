"""Reports that replay feeds with file touches, deletions and outages applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.operators.enrichment import enrich_from_versions
from holdover.operators.keyed import get_latest_per_key
from holdover.operators.replay import Replay
from holdover.plans.prices import PriceFeeds
from holdover.sources.tables import Tables


def skip_seen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all admissions, skipping touched entries while tracked as seen and readmitting them afterwards."""
    tables = Tables(spark, data_dir)
    return Replay(
        tables.history(), tables.read("entry_changes").filter("kind = 'touch'")
    ).admissions


def replay_with_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each tick actually served, given downtime, listing failures, touches and deletions.

    ``planned_version`` is the version it would have served without incidents. ``n_price_rows`` and
    ``total_price`` cover the version's files that still existed when the tick ran.
    """
    tables = Tables(spark, data_dir)
    history = tables.history()
    aggregations = F.expr("count(*) AS n_price_rows"), F.expr(
        "sum(price) AS total_price"
    )
    file_totals = tables.read("price_rows").groupBy("entry_id").agg(*aggregations)
    served = Replay(
        history, tables.read("entry_changes"), tables.read("outages")
    ).served(file_totals)
    planned = history.timeline.selectExpr(
        "feed_id", "tick", "version AS planned_version"
    )
    return history.join_per_tick(served, planned)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests mispriced because of incidents, and compute the financial impact.

    Returns one row per feed, planned version and served version with ``n_mispriced`` above zero.
    ``correction`` is how much more those requests should have cost, where both prices are known.
    """
    prices = PriceFeeds(spark, data_dir)
    history, tables = prices.history, prices.tables
    replay = Replay(history, tables.read("entry_changes"), tables.read("outages"))
    served = replay.timeline.selectExpr("feed_id", "tick", "version AS served_version")
    planned = history.in_force(prices.deliveries).withColumnRenamed(
        "version", "planned_version"
    )
    group_columns = ["feed_id", "planned_version", "served_version"]
    requests = (
        history.join_per_tick(planned, served)
        .select(*group_columns, "request_id", "sku", "qty")
        .distinct()
    )
    lookup_tables = {
        "planned": prices.by_sku("price"),
        "served": get_latest_per_key(
            replay.snapshots(prices.records), "sku", ["price"]
        ),
    }
    enriched = enrich_from_versions(
        requests, lookup_tables, "sku", fact_id="request_id", census=prices.asked_skus
    )
    totals = enriched.groupBy(*group_columns).agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(planned_price IS DISTINCT FROM served_price) AS n_mispriced"),
        F.expr(
            "cast(coalesce(sum(qty * (planned_price - served_price)), 0) AS decimal(38, 2)) AS correction"
        ),
    )
    return totals.filter("n_mispriced > 0")
