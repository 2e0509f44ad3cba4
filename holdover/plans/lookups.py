"""Batch joins of requests to the snapshot versions that were active when they arrived."""

from pyspark.sql import DataFrame, SparkSession

from holdover.functions.clock import time_of
from holdover.functions.records import parse_list_items
from holdover.operators import alignment, enrichment
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import duplicate_row_salt_expr, join_all_matches
from holdover.operators.keyed import get_latest_per_key
from holdover.operators.ranges import lookup_narrowest_range
from holdover.operators.rules import match_most_specific_rule
from holdover.plans.prices import PriceFeeds
from holdover.sources.tables import Tables
from holdover.storage.workspace import materialize

COMPARISON_HOURS = (6, 12, 18, 24)


def enrich_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each delivery to all records for its SKU in the price list active at its tick."""
    prices = PriceFeeds(spark, data_dir)
    joined = join_all_matches(
        prices.history.in_force(
            prices.deliveries.select("request_id", "feed_id", "arrived_ms", "sku")
        ),
        prices.snapshots,
        [*VERSION_KEY, "sku"],
        spread_by=duplicate_row_salt_expr("request_id"),
        spread_table_by=["entry_id", "line_no"],
        census=prices.asked_skus,
    )
    return joined.select(
        "request_id",
        "feed_id",
        "tick",
        "version",
        "entry_id",
        "line_no",
        "category",
        "price",
    )


def point_in_time_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the price served as of its event time, without look-ahead."""
    prices = PriceFeeds(spark, data_dir)
    requests = prices.history.served_at(prices.deliveries, "event_ms").select(
        "request_id", *VERSION_KEY, "event_ms", "sku"
    )
    enriched = enrichment.enrich(
        requests.distinct(),
        prices.by_sku("price"),
        "sku",
        fact_id="request_id",
        census=prices.asked_skus,
    )
    with_version_time = prices.history.with_clock(enriched).withColumn(
        "version_ms", time_of("version")
    )
    return with_version_time.selectExpr(
        "request_id",
        *VERSION_KEY,
        "event_ms - version_ms AS version_age_ms",
        "matched",
        "price",
    )


def last_known_price_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with its active price, falling back to the latest earlier version that has one."""
    prices = PriceFeeds(spark, data_dir)
    known_prices = get_latest_per_key(
        prices.snapshots.filter("price IS NOT NULL"),
        "sku",
        ["price"],
        versions_together=True,
    )
    enriched = enrichment.lookup_nearest_records(
        prices.history,
        prices.requests("sku"),
        known_prices,
        "sku",
        fact_id="request_id",
        census=prices.asked_skus,
    )
    return enriched.selectExpr(
        "request_id",
        *VERSION_KEY,
        "last_held.version AS source_version",
        "last_held.price",
        "(last_held.version < version) IS TRUE AS is_fallback",
    )


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose SKU was not in the active list, and why (e.g. withdrawn, not yet published, unknown)."""
    prices = PriceFeeds(spark, data_dir)
    listed_skus = materialize(
        prices.snapshots.select(*VERSION_KEY, "sku").distinct(), "listed-skus"
    )
    enriched = enrichment.lookup_nearest_records(
        prices.history,
        prices.requests("sku"),
        listed_skus.dropna(),
        "sku",
        fact_id="request_id",
        census=prices.asked_skus,
    )
    non_empty_versions = listed_skus.selectExpr(
        *VERSION_KEY, "true AS has_records"
    ).distinct()
    return (
        prices.history.join_per_version(enriched, non_empty_versions, "left")
        .filter("last_held.version IS DISTINCT FROM version")
        .selectExpr(
            "request_id",
            *VERSION_KEY,
            "sku",
            "last_held.version AS last_version",
            "next_held.version AS next_version",
            """CASE WHEN sku IS NULL THEN 'no_sku'
                    WHEN has_records IS NULL THEN 'empty_snapshot'
                    WHEN last_held IS NOT NULL THEN 'withdrawn'
                    WHEN next_held IS NOT NULL THEN 'not_yet'
                    ELSE 'unknown' END AS reason""",
        )
    )


def late_request_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections for late-arriving requests whose served price differs from the event-time price."""
    prices = PriceFeeds(spark, data_dir)
    late_requests = prices.history.in_force(
        prices.deliveries.filter("event_ms < arrived_ms")
    )
    served = late_requests.selectExpr(
        "request_id", "feed_id", "event_ms", "sku", "qty", "version AS served_version"
    )
    requests = prices.history.in_force(served, "event_ms").withColumnRenamed(
        "version", "proper_version"
    )
    version_mismatches = requests.filter("served_version != proper_version").distinct()
    lookup_tables = dict.fromkeys(["served", "proper"], prices.by_sku("price"))
    enriched = enrichment.enrich_from_versions(
        version_mismatches,
        lookup_tables,
        "sku",
        fact_id="request_id",
        census=prices.asked_skus,
    )
    return enriched.filter("served_price IS DISTINCT FROM proper_price").selectExpr(
        "request_id",
        "feed_id",
        "served_version",
        "proper_version",
        "served_price",
        "proper_price",
        "cast(qty * (proper_price - served_price) AS decimal(38, 2)) AS correction",
    )


def unused_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that were published but never requested while they were being served."""
    prices = PriceFeeds(spark, data_dir)
    return enrichment.find_unused_keys(
        prices.history,
        prices.history.in_force(prices.deliveries),
        prices.snapshots,
        "sku",
    )


def range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the narrowest range containing each request's address, and its area, in every range feed."""
    tables = Tables(spark, data_dir)
    history = tables.history("ranges").pinned(manifest=True)
    requests = _requests_for_each_feed(tables, history, "address")
    ranges = history.snapshots(tables.read("range_rows"))
    bounds = ("first_address", "last_address")
    requested_addresses = tables.read("requests").select("address")
    enriched = lookup_narrowest_range(
        history,
        requests,
        ranges,
        "address",
        bounds,
        ["area"],
        fact_id="request_id",
        census=requested_addresses,
    )
    return enriched.drop("address").withColumnRenamed("feed_id", "range_feed_id")


def prefix_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision of the most specific rule matching each request, in every rule feed."""
    tables = Tables(spark, data_dir)
    history = tables.history("rules").pinned(manifest=True)
    requests = _requests_for_each_feed(tables, history, "route", "qty")
    rules = history.snapshots(tables.read("rule_rows"))
    requested_routes = tables.read("requests").select("route")
    decisions = match_most_specific_rule(
        history, requests, rules, fact_id="request_id", census=requested_routes
    )
    return decisions.drop("qty").withColumnRenamed("feed_id", "rule_feed_id")


def join_two_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SKUs blocked by each blocklist at every tick of each price list."""
    prices = PriceFeeds(spark, data_dir)
    blocklist_history = prices.tables.history("blocklist").pinned()
    blocked_skus = parse_list_items(
        prices.tables.lines(blocklist_history)
    ).withColumnRenamed("value", "sku")
    return alignment.count_shared_keys_per_tick(
        prices.history, prices.snapshots, blocklist_history, blocked_skus, "sku"
    ).selectExpr(
        "feed_id",
        "other_feed_id AS list_feed_id",
        "tick",
        "version AS price_version",
        "other_version AS list_version",
        "n_keys AS n_skus",
        "n_shared AS n_blocked",
    )


def cross_feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's price range across all price lists, and the cheapest list, at six-hour intervals."""
    prices = PriceFeeds(spark, data_dir)
    origin_ms = min((feed.zero_ms for feed in prices.history.settings), default=0)
    timestamps_ms = [origin_ms + hours * 3_600_000 for hours in COMPARISON_HOURS]
    return alignment.compare_feeds(
        prices.history, prices.records, timestamps_ms, "sku", "price"
    ).selectExpr(
        "at_ms",
        "sku",
        "n_feeds",
        "lowest.price AS min_price",
        "max_price",
        "lowest.feed_id AS cheapest_feed_id",
        "lowest.version AS cheapest_version",
    )


def _requests_for_each_feed(
    tables: Tables, history: History, *columns: str
) -> DataFrame:
    """Pair every delivery with each feed's active version, regardless of which price list it requested."""
    return history.in_force(history.for_each_feed(tables.read("requests"))).select(
        "request_id", *VERSION_KEY, *columns
    )
