"""Retention rules: when versions expire and which entries can then be deleted from a watched directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.frames import explode_longs
from holdover.operators.history import History
from holdover.operators.publications import summarize_folders


def compute_release_schedule(
    history: History, windows_ticks: Sequence[int] = (0,)
) -> DataFrame:
    """Compute each version's release tick for each downstream window length.

    A version is released once no retained tick uses it. The retention period is the horizon or the
    window, whichever is longer. The latest version is never released.
    """
    return history.versions.withColumn(
        "window_ticks", explode_longs(windows_ticks)
    ).selectExpr(
        "feed_id",
        "window_ticks",
        "version",
        "next_version",
        "next_version + greatest(horizon_ticks, window_ticks) - 1 AS release_tick",
        "(release_tick <= last_tick) IS TRUE AS expired",
        "n_entries AS n_paths",
    )


def find_deletable_entries(history: History) -> DataFrame:
    """Find top-level entries that no snapshot, restart or later tick can need, without deleting them.

    ``reason`` is ``released`` if the entry's version has expired, ``rejected`` if it was permanently
    rejected, or ``leftover`` if it is a hidden entry from a write that has been idle for a full horizon.
    """
    release_schedule = compute_release_schedule(history).selectExpr(
        "feed_id", "version AS tick", "expired"
    )
    reason = F.expr(
        """CASE WHEN verdict = 'admitted' THEN if(expired, 'released', NULL)
                WHEN verdict != 'filtered' THEN 'rejected'
                WHEN mtime_ms <= zero_ms + last_tick * slide_ms - horizon_ms THEN 'leftover' END"""
    )
    candidates = history.join_per_tick(
        history.judged.filter("tick <= last_tick"), release_schedule, "left"
    )
    deletable = candidates.withColumn("reason", reason).filter("reason IS NOT NULL")
    return deletable.join(
        summarize_folders(history.entries), ["feed_id", "path"], "left"
    ).selectExpr(
        "entry_id",
        "feed_id",
        "path",
        "reason",
        "1 + if(is_dir, coalesce(n_below, 0), 0) AS n_entries",
        "length + if(is_dir, coalesce(bytes_below, 0), 0) AS n_bytes",
    )
