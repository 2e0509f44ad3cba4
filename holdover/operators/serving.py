"""Per-tick serving metrics, point-in-time snapshots, staleness and bootstrap periods.

Snapshots are aggregated once per version and the results are forward-filled across ticks, so an
idle tick costs one row regardless of snapshot size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.clock import tick_of, time_of
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import broadcast_settings


def aggregate_by_version(
    history: History, df: DataFrame, **aggregations: str
) -> DataFrame:
    """Return :attr:`History.versions` with SQL aggregates of each version's rows, defaulting to 0."""
    totals = df.groupBy(*VERSION_KEY).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )
    joined = history.join_per_version(history.versions, totals, "left")
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in aggregations}
    )


def forward_fill_ticks(versions: DataFrame) -> DataFrame:
    """Explode each row into one row per ``tick`` from ``version`` through ``until_tick``."""
    return versions.withColumn("tick", F.expr("explode(sequence(version, until_tick))"))


def build_tick_report(history: History, records: DataFrame) -> DataFrame:
    """Report the newly admitted entries and the number of records served at each tick.

    ``new_files`` collects all of a tick's new paths into one row. For publications with millions of
    individual files, use :attr:`History.admitted`, which has one row per file.
    """
    version_counts = aggregate_by_version(
        history, history.snapshots(records), n_rows="count(*)"
    )
    arrivals = history.admitted.groupBy("feed_id", F.expr("version AS tick")).agg(
        F.expr("sort_array(collect_list(path)) AS paths")
    )
    return (
        forward_fill_ticks(version_counts)
        .join(arrivals, ["feed_id", "tick"], "left")
        .selectExpr(
            "feed_id",
            "tick",
            "version",
            "if(tick = version, n_entries, 0) AS n_new_files",
            "coalesce(paths, array()) AS new_files",
            "n_rows",
        )
    )


def get_snapshots_as_of(
    history: History, records: DataFrame, as_of_times: DataFrame
) -> DataFrame:
    """Return the records served as of each (``feed_id``, ``at_ms``) pair in ``as_of_times``.

    Only files from the requested versions are joined. Nothing is served before tick 1.
    """
    requested_versions = history.served_at(as_of_times, "at_ms").filter(
        "version IS NOT NULL"
    )
    return history.snapshots(records, only=requested_versions).join(
        broadcast_settings(requested_versions, like=as_of_times), VERSION_KEY
    )


def get_snapshot_as_of(
    history: History,
    records: DataFrame,
    feed_id: int,
    *,
    at_ms: int | None = None,
    tick: int | None = None,
) -> DataFrame:
    """Return the records served by one feed as of a timestamp or tick."""
    if (at_ms is None) == (tick is None):
        raise ValueError("give either at_ms or tick")
    feed_history = history.of_feeds([feed_id])
    as_of_ms = F.lit(at_ms) if tick is None else time_of(f"{tick}L")
    return get_snapshots_as_of(
        feed_history,
        records,
        feed_history.feeds.select("feed_id", as_of_ms.alias("at_ms")),
    ).drop("at_ms")


def compute_bootstrap_periods(history: History, requests: DataFrame) -> DataFrame:
    """Count the empty ticks before each feed's first admission, and the requests received in them."""
    first_admissions = history.admitted.groupBy("feed_id").agg(
        F.expr("min(version) AS first_admitting_tick")
    )
    broadcast_like_feeds = partial(broadcast_settings, like=history.feeds)
    periods = history.feeds.join(
        broadcast_like_feeds(first_admissions), "feed_id", "left"
    ).withColumn(
        "n_bootstrap_ticks", F.expr("coalesce(first_admitting_tick - 1, last_tick)")
    )
    in_bootstrap = tick_of("arrived_ms") <= F.col("n_bootstrap_ticks")
    bootstrap_requests = requests.join(broadcast_like_feeds(periods), "feed_id").filter(
        in_bootstrap
    )
    request_counts = bootstrap_requests.groupBy("feed_id").agg(
        F.expr("count(DISTINCT request_id) AS n_requests")
    )
    return periods.join(
        broadcast_like_feeds(request_counts), "feed_id", "left"
    ).selectExpr(
        "feed_id",
        "n_bootstrap_ticks > 0 AS starts_empty",
        "first_admitting_tick",
        "n_bootstrap_ticks",
        "coalesce(n_requests, 0) AS n_requests",
    )


def compute_staleness(
    history: History, requests: DataFrame, max_age_ms: int
) -> DataFrame:
    """Compute each version's maximum data age, and count ticks and requests served past ``max_age_ms``.

    Age is measured from the newest entry's mtime, or from the watcher's start if nothing was admitted.
    """
    data_ms = "coalesce(newest_mtime_ms, start_ms)"
    first_stale_tick = tick_of(f"{data_ms} + {max_age_ms} + 1")
    versioned_requests = history.in_force(
        requests.select("request_id", "feed_id", "arrived_ms")
    )
    tick_counts = versioned_requests.groupBy(*VERSION_KEY, "tick").agg(
        F.expr("count(DISTINCT request_id) AS n")
    )
    with_timestamps = history.with_version(
        tick_counts, "newest_mtime_ms", "start_ms", "zero_ms", "slide_ms"
    )
    version_counts = aggregate_by_version(
        history,
        with_timestamps.withColumn("stale_from", first_stale_tick),
        n_requests="sum(n)",
        n_stale_requests="sum(if(tick >= stale_from, n, 0))",
    )
    return version_counts.withColumns(
        {"stale_from": first_stale_tick, "until_ms": time_of("until_tick")}
    ).selectExpr(
        "feed_id",
        "version",
        f"{data_ms} AS data_ms",
        "until_tick - version + 1 AS n_ticks",
        "until_ms - data_ms AS max_age_ms",
        "greatest(0, until_tick - greatest(version, stale_from) + 1) AS n_stale_ticks",
        "n_requests",
        "n_stale_requests",
    )
