"""Alignment and comparison of feeds with different tick schedules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.frames import explode_longs
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.keyed import get_latest_per_key

VERSION_PAIR_KEY = ["feed_id", "version", "other_feed_id", "other_version"]


def align_timelines(history: History, other: History) -> DataFrame:
    """Return one row per tick of ``history`` and feed of ``other``, with that feed's version as of the tick."""
    ticks = history.timeline.selectExpr(
        "struct(feed_id, tick, version) AS own", "tick_ms"
    )
    return other.served_at(other.for_each_feed(ticks), "tick_ms").selectExpr(
        "own.*", "feed_id AS other_feed_id", "version AS other_version"
    )


def count_shared_keys_per_tick(
    history: History,
    snapshots: DataFrame,
    other: History,
    other_snapshots: DataFrame,
    key: str,
) -> DataFrame:
    """Extend :func:`align_timelines` with each tick's ``n_keys`` and ``n_shared``, the count also in the other feed.

    Keys are joined once per pair of concurrently active versions, not once per tick.
    """
    timeline = align_timelines(history, other)
    n_other_feeds = len(other.settings)
    version_pairs = timeline.select(*VERSION_PAIR_KEY).distinct()
    join_cols = ["other_feed_id", "other_version", key]
    other_keys = (
        get_latest_per_key(other_snapshots, key)
        .toDF(*join_cols)
        .withColumn("is_shared", F.lit(True))
    )
    counts = (
        history.join_per_tick(
            get_latest_per_key(snapshots, key),
            version_pairs,
            on=VERSION_KEY,
            copies=n_other_feeds,
        )
        .join(other_keys, join_cols, "left")
        .groupBy(*VERSION_PAIR_KEY)
        .agg(F.expr("count(*) AS n_keys"), F.expr("count(is_shared) AS n_shared"))
    )
    # A struct join key is null-safe, so ticks still match when the other feed has no version yet.
    pair_key = F.struct(*VERSION_PAIR_KEY).alias("pair")
    pair_counts = counts.select(pair_key, "n_keys", "n_shared")
    tick_counts = history.join_per_tick(
        timeline.select("*", pair_key), pair_counts, "left", ["pair"], n_other_feeds
    )
    return tick_counts.drop("pair").fillna(0, ["n_keys", "n_shared"])


def compare_feeds(
    history: History,
    records: DataFrame,
    timestamps_ms: Sequence[int],
    key: str,
    value: str,
) -> DataFrame:
    """Return each key's minimum and maximum value across the feeds serving it at each timestamp.

    ``lowest`` is a struct of the minimum value and the first feed and version that have it.
    """
    feed_timestamps = history.feeds.select(
        "feed_id", explode_longs(timestamps_ms).alias("at_ms")
    )
    active_versions = history.served_at(feed_timestamps, "at_ms").select(
        "at_ms", *VERSION_KEY
    )
    latest_values = get_latest_per_key(
        history.snapshots(records, only=active_versions), key, [value]
    ).filter(f"{value} IS NOT NULL")
    return (
        history.join_per_tick(
            latest_values, active_versions, on=VERSION_KEY, copies=len(timestamps_ms)
        )
        .groupBy(key, "at_ms")
        .agg(
            F.expr("count(*) AS n_feeds"),
            F.expr(f"min(struct({value}, feed_id, version)) AS lowest"),
            F.expr(f"max({value}) AS max_{value}"),
        )
    )
