"""Scheduled incremental ingestion: append entries that are new since the last run to a stored manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.functions.clock import time_of
from holdover.functions.paths import is_top_level
from holdover.jobs.progress import (
    build_tick_markers,
    get_pending_feeds,
    with_committed_tick,
)
from holdover.operators.admission import classify_entries
from holdover.operators.history import History
from holdover.storage.table import StoredTable

MANIFEST_SCHEMA = "feed_id long, path string, version long, entry_id long, is_dir boolean, mtime_ms long, length long"


def get_manifest_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of admitted top-level entries maintained by :func:`catch_up`."""
    return StoredTable(spark, path, schema=MANIFEST_SCHEMA)


def catch_up(history: History, path: str) -> DataFrame:
    """Process each feed's pending ticks, append the admitted entries, and return a ``verdict`` per entry.

    Entries stored by an earlier run are marked ``seen``. Committed ticks are immutable, so a
    late-arriving entry is treated as becoming visible at the first pending tick.
    """
    table = get_manifest_table(history.feeds.sparkSession, path)
    listing_df = with_committed_tick(
        history, history.with_clock(history.entries.filter(is_top_level())), table
    )
    min_visible_ms = F.when(
        F.expr("verdict = 'admitted'"), time_of("finished_tick + 1")
    )
    entries = classify_entries(listing_df, history.accept).withColumn(
        "visible_ms", F.greatest("visible_ms", min_visible_ms)
    )
    existing_df = table.read().selectExpr(
        "feed_id", "path", "version AS stored_version"
    )
    classified_df = (
        classify_entries(entries, history.accept)
        .join(existing_df, ["feed_id", "path"], "left")
        .withColumn(
            "verdict",
            F.expr(
                "if(verdict = 'filtered' OR stored_version IS NULL, verdict, 'seen')"
            ),
        )
        .withColumn(
            "version",
            F.expr(
                "CASE verdict WHEN 'seen' THEN stored_version WHEN 'admitted' THEN tick END"
            ),
        )
    )
    if pending_feeds := get_pending_feeds(history, table):
        new_entries = classified_df.filter("verdict = 'admitted'").select(
            *table.read().columns
        )
        table.commit(new_entries, marks=build_tick_markers(pending_feeds.items()))
    return classified_df.select("entry_id", "feed_id", "verdict", "version")
