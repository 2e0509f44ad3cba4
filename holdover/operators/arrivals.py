"""Admission outcomes for directory entries, and what-if analysis of alternative settings."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.frames import explode_longs
from holdover.functions.clock import tick_of
from holdover.functions.paths import PathFilter, any_name, is_top_level
from holdover.operators.admission import with_feed_limits, classify_entries
from holdover.operators.history import History
from holdover.operators.joins import broadcast_settings


def compute_due_ticks(history: History) -> DataFrame:
    """Return the tick at which each top-level entry is due, and its wait time until that tick."""
    return history.judged.selectExpr(
        "entry_id",
        "feed_id",
        "greatest(mtime_ms, visible_ms) AS ready_ms",
        "tick",
        "tick_ms",
        "tick_ms - ready_ms AS wait_ms",
    )


def verdicts(history: History) -> DataFrame:
    """Return each top-level entry's admission verdict, and its version if it was admitted."""
    return history.judged.selectExpr(
        "entry_id",
        "feed_id",
        "path",
        "verdict",
        "if(verdict = 'admitted', tick, NULL) AS version",
    )


def find_deferred_entries(history: History) -> DataFrame:
    """Return entries that were future-dated at the first tick they were visible, with their admission status."""
    entries = history.judged.filter("verdict != 'filtered'").withColumn(
        "seen_tick", tick_of("visible_ms")
    )
    return entries.filter("seen_tick <= last_tick AND seen_tick < tick").selectExpr(
        "entry_id",
        "feed_id",
        "seen_tick",
        "tick AS due_tick",
        "tick - seen_tick AS ticks_waited",
        "verdict AS status",
    )


def find_late_entries(history: History) -> DataFrame:
    """Return entries that were at least one slide interval old when due, and whether they were dropped."""
    late_entries = history.judged.filter(
        "verdict IN ('admitted', 'too_old') AND tick_ms - mtime_ms >= slide_ms"
    )
    return late_entries.selectExpr(
        "entry_id",
        "feed_id",
        "tick",
        "tick_ms - mtime_ms AS age_ms",
        "horizon_ms",
        "verdict = 'too_old' AS dropped",
    )


def find_pre_existing_entries(history: History) -> DataFrame:
    """Return entries that predate the watcher, and whether they load as configured and with ``new_files_only`` off."""
    pre_existing = history.judged.filter(
        "verdict != 'filtered' AND mtime_ms <= start_ms"
    )
    overridden = pre_existing.withColumns(
        {"admitted": F.expr("verdict = 'admitted'"), "new_files_only": F.lit(False)}
    )
    return classify_entries(with_feed_limits(overridden), any_name).selectExpr(
        "entry_id",
        "feed_id",
        "tick",
        "start_ms - mtime_ms AS age_ms",
        "verdict = 'admitted' AS loads_if_off",
        "admitted",
    )


def compare_admission_filters(
    history: History, filters: Mapping[str, PathFilter]
) -> DataFrame:
    """Return the entries that each named filter would admit in place of the history's filter, in one scan."""
    filter_matches = [
        F.when(path_filter(F.col("path")), name)
        for name, path_filter in filters.items()
    ]
    return replace(history, accept=any_name).admitted.select(
        F.explode(F.array_compact(F.array(*filter_matches))).alias("filter_name"),
        "entry_id",
        "feed_id",
        "path",
        F.expr("version AS tick"),
    )


def sweep_setting(history: History, setting: str, values: Sequence[int]) -> DataFrame:
    """Compute each feed's admission metrics for alternative values of a setting, over the same time range.

    ``setting`` is ``min_remember_s`` or ``slide_ms``. ``total_wait_ms`` is how long the admitted
    entries waited for their ticks. All values are evaluated in one scan of the entries.
    """
    scenarios = history.feeds.withColumn("run_ms", F.expr("last_tick * slide_ms"))
    scenarios = scenarios.withColumn(setting, explode_longs(values)).withColumn(
        "last_tick", F.expr("run_ms div slide_ms")
    )
    clocks = with_feed_limits(scenarios)
    scenario_key = ["feed_id", setting, "horizon_ms"]
    entries = history.entries.filter(is_top_level()).join(
        broadcast_settings(clocks), "feed_id"
    )
    metrics = (
        classify_entries(entries, history.accept)
        .withColumn("taken", F.expr("verdict = 'admitted'"))
        .groupBy(*scenario_key)
        .agg(
            F.expr("count_if(taken) AS n_admitted"),
            F.expr("count_if(verdict = 'too_old') AS n_too_old"),
            F.expr(
                "1 + count(DISTINCT if(taken AND tick > 1, tick, NULL)) AS n_versions"
            ),
            F.expr(
                "sum(if(taken, tick_ms - greatest(mtime_ms, visible_ms), 0)) AS total_wait_ms"
            ),
        )
    )
    return (
        clocks.select(*scenario_key)
        .join(metrics, scenario_key, "left")
        .fillna({"n_versions": 1})
        .fillna(0)
    )
