"""Rules that determine whether, and at which tick, a directory entry is admitted.

An entry that is published once has a single candidate tick: the first one by which it is both
visible and no longer future-dated. All rules are therefore row-level predicates, and need
neither a loop over ticks nor a shuffle. Batch jobs and the live watcher share them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.clock import tick_of, time_of
from holdover.functions.paths import PathFilter, not_hidden

DEFAULT_REMEMBER_S = 60


def with_feed_limits(feeds: DataFrame) -> DataFrame:
    """Add the admission limits derived from each feed's settings.

    ``horizon_ticks`` is the allowed lateness: the remember duration rounded up to whole ticks.
    ``horizon_ms`` is the same in milliseconds. Entries modified at or before ``cutoff_ms``
    are never admitted.
    """
    remember_ms = (
        f"1000L * coalesce(min_remember_s, shared_remember_s, {DEFAULT_REMEMBER_S})"
    )
    horizon_ticks = f"(({remember_ms} - 1) div slide_ms + 1)"
    return feeds.withColumns(
        {
            "horizon_ticks": F.expr(horizon_ticks),
            "horizon_ms": F.expr(f"{horizon_ticks} * slide_ms"),
            "cutoff_ms": F.expr("if(new_files_only IS FALSE, 0L, start_ms)"),
        }
    )


def classify_entries(
    entries: DataFrame, path_filter: PathFilter = not_hidden
) -> DataFrame:
    """Add ``tick``, ``tick_ms`` and ``verdict`` to top-level entries joined to their feed's clock.

    The verdict is the first match among ``filtered``, ``pending`` (due after
    ``last_tick``), ``pre_existing``, ``too_old`` and ``admitted``.
    """
    timing_verdict = F.expr("""CASE WHEN tick > last_tick THEN 'pending'
                WHEN mtime_ms <= cutoff_ms THEN 'pre_existing'
                WHEN mtime_ms <= tick_ms - horizon_ms THEN 'too_old'
                ELSE 'admitted' END""")
    return (
        entries.withColumn("tick", tick_of("greatest(mtime_ms, visible_ms)"))
        .withColumn("tick_ms", time_of("tick"))
        .withColumn(
            "verdict",
            F.when(path_filter(F.col("path")), timing_verdict).otherwise("filtered"),
        )
    )
