"""Feed replay that accounts for touched or deleted entries and watcher outages.

A touched entry can be readmitted once its version has been released. This creates a new version,
which releases another, so entries are no longer independent. However, they interact only through
the feed's version list, which is small. Given an estimate of that list, each entry's admissions
can be computed from its own row. The replay alternates between computing admissions and versions
until it reaches a fixed point. Each tick depends only on earlier ticks, so every iteration
finalizes more of the list and the result is exact. It usually converges in two or three iterations.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.frames import create_local_df
from holdover.functions.clock import tick_of, ticks_elapsed, time_of
from holdover.functions.paths import is_folder_file, is_top_level, top_level_folder
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import broadcast_settings, lookup
from holdover.storage.workspace import materialize

NEVER_SENTINEL = 1 << 62


@dataclass(frozen=True, eq=False)
class Replay:
    """Reconstructs the feeds of a history with change events and outages applied.

    ``changes`` contains ``touch`` and ``delete`` events; deletions are permanent. ``outages``
    contains intervals in which the job was ``stopped`` or the ``listing`` failed. A tick scheduled
    while the job is stopped runs on restart and sees the directory state at that time.
    """

    history: History
    changes: DataFrame
    outages: DataFrame | None = None

    @cached_property
    def admissions(self) -> DataFrame:
        """One row per admission of an entry, with its ``tick``, ``mtime_ms`` at that tick and ordinal ``nth``."""
        candidates = materialize(self._chances(), "admission-chances")
        single_admissions = candidates.filter("size(chances) = 1").selectExpr(
            "entry_id",
            "chances[0].first_tick AS tick",
            "feed_id",
            "chances[0].mtime_ms AS mtime_ms",
            "1L AS nth",
        )
        repeat_candidates = candidates.filter("size(chances) > 1")
        ticks = (
            candidates.selectExpr(
                "feed_id", "explode(chances.first_tick)", "size(chances) = 1"
            )
            .distinct()
            .collect()
        )
        known_versions = {
            (feed_id, tick)
            for feed_id, tick, is_only_interval in ticks
            if is_only_interval
        }
        versions = {(feed_id, tick) for feed_id, tick, _ in ticks}
        while True:
            repeat_admissions = self._take_chances(repeat_candidates, versions)
            admitted_ticks = (
                repeat_admissions.select("feed_id", "tick").distinct().collect()
            )
            prev_versions = versions
            versions = known_versions.union(map(tuple, admitted_ticks))
            if versions == prev_versions:
                return single_admissions.unionByName(repeat_admissions)

    @cached_property
    def timeline(self) -> DataFrame:
        """One row per executed tick, with ``ran_ms``, ``listing_ok``, ``version`` and ``n_admitted``."""
        run_time_sql = "aggregate(stops, tick_ms, (t, stop) -> if(stop.from_ms <= t, greatest(t, stop.to_ms), t))"
        ticks = (
            self._clocks.withColumn("tick", F.expr("explode(sequence(1L, last_tick))"))
            .withColumn("tick_ms", time_of("tick"))
            .withColumn("ran_ms", F.expr(run_time_sql))
            .filter(f"ran_ms < {NEVER_SENTINEL}")
        )
        counts = self.admissions.groupBy("feed_id", "tick").agg(F.expr("count(*) AS n"))
        return self.history.join_per_tick(ticks, counts, "left").selectExpr(
            "feed_id",
            "tick",
            "ran_ms",
            f"{_next_available_tick_sql('tick')} = tick AS listing_ok",
            "max(if(n > 0, tick, 1L)) OVER (PARTITION BY feed_id ORDER BY tick) AS version",
            "coalesce(n, 0) AS n_admitted",
        )

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per version and file, where ``gone_tick`` is the first tick to observe the file's deletion."""
        entries = self.history.entries
        deletions = (
            self.changes.filter("kind = 'delete'")
            .groupBy("entry_id")
            .agg(F.expr("min(at_ms) AS gone_ms"))
        )
        admitted = (
            self.admissions.selectExpr("entry_id", "tick AS version")
            .join(entries.filter(is_top_level()), "entry_id")
            .join(deletions, "entry_id", "left")
        )
        folders = admitted.filter("is_dir").selectExpr(
            "feed_id", "path AS folder", "version", "gone_ms AS folder_gone_ms"
        )
        folder_files = entries.filter(is_folder_file()).select(
            "entry_id", "feed_id", top_level_folder().alias("folder")
        )
        admitted_folder_files = (
            lookup(
                folder_files,
                folders,
                ["feed_id", "folder"],
                "inner",
                spread_by="entry_id",
            )
            .join(deletions, "entry_id", "left")
            .selectExpr(
                "entry_id", *VERSION_KEY, "least(gone_ms, folder_gone_ms) AS gone_ms"
            )
        )
        files = (
            admitted.filter("NOT is_dir")
            .select(*admitted_folder_files.columns)
            .unionByName(admitted_folder_files)
        )
        files_with_ticks = _with_first_visible_ticks(
            self._with_clock(files), gone_tick="gone_ms"
        )
        return files_with_ticks.select("entry_id", *VERSION_KEY, "gone_tick")

    def snapshots(self, records: DataFrame) -> DataFrame:
        """Like :meth:`History.snapshots`, but using only the files that existed when each version was read."""
        files = self.manifest.filter("gone_tick IS NULL OR gone_tick > version").select(
            "entry_id", *VERSION_KEY
        )
        return lookup(
            records,
            materialize(files, "replayed-files"),
            ["entry_id"],
            "inner",
            spread_by="line_no",
        )

    def served(self, file_metrics: DataFrame) -> DataFrame:
        """Return :attr:`timeline` with totals over the version's files that still existed at each tick.

        ``file_metrics`` has one row per ``entry_id``, and each of its other columns is summed.
        ``n_files`` counts the remaining files and ``n_missing_files`` counts the deleted ones.
        """
        measures = [
            "n_files",
            *(name for name in file_metrics.columns if name != "entry_id"),
        ]
        per_deletion_tick = (
            self.manifest.join(file_metrics, "entry_id", "left")
            .withColumn("n_files", F.lit(1))
            .groupBy(*VERSION_KEY, "gone_tick")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        )
        # Add each file at its version's tick and subtract it at the tick that observes its deletion.
        deltas = (
            per_deletion_tick.selectExpr(
                "*",
                f"stack(2, version, 1, greatest(version, coalesce(gone_tick, {NEVER_SENTINEL})), -1) AS (tick, sign)",
            )
            .groupBy(*VERSION_KEY, "tick")
            .agg(
                F.expr("sum(if(sign < 0, n_files, 0)) AS n_missing_files"),
                *(
                    F.expr(f"sum(if(sign < 0, -{name}, {name})) AS {name}")
                    for name in measures
                ),
            )
        )
        cumulative_window = "OVER (PARTITION BY feed_id, version ORDER BY tick)"
        return self.timeline.join(deltas, [*VERSION_KEY, "tick"], "left").selectExpr(
            *self.timeline.columns,
            *(
                f"coalesce(sum({name}) {cumulative_window}, 0) AS {name}"
                for name in ["n_missing_files", *measures]
            ),
        )

    @cached_property
    def _clocks(self) -> DataFrame:
        """Feed clocks with downtime intervals (``stops``, in ms) and listing failures (``blind``, in ticks)."""
        clocks = self.history.clocks
        no_stops = "cast(array() AS array<struct<from_ms: long, to_ms: long>>)"
        no_failures = "cast(array() AS array<struct<from_tick: long, to_tick: long>>)"
        if self.outages is None:
            return clocks.selectExpr(
                "*", f"{no_stops} AS stops", f"{no_failures} AS blind"
            )
        intervals = self.outages.selectExpr(
            "feed_id", "kind", "from_ms", f"coalesce(to_ms, {NEVER_SENTINEL}) AS to_ms"
        )
        stops = (
            intervals.filter("kind = 'stopped'")
            .groupBy("feed_id")
            .agg(F.expr("sort_array(collect_set(struct(from_ms, to_ms))) AS stops"))
        )
        clocks = clocks.join(stops, "feed_id", "left").withColumn(
            "stops", F.expr(f"coalesce(stops, {no_stops})")
        )
        failures = (
            intervals.filter("kind = 'listing'").drop("kind").join(clocks, "feed_id")
        )
        failed_ticks = (
            _with_first_visible_ticks(failures, from_tick="from_ms", to_tick="to_ms")
            .groupBy("feed_id")
            .agg(F.expr("sort_array(collect_set(struct(from_tick, to_tick))) AS blind"))
        )
        clocks = clocks.join(failed_ticks, "feed_id", "left").withColumn(
            "blind", F.expr(f"coalesce(blind, {no_failures})")
        )
        return materialize(clocks, "outage-clocks")

    def _with_clock(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast_settings(self._clocks), "feed_id")

    def _chances(self) -> DataFrame:
        """Return the tick intervals in which each entry can be admitted, unless the watcher still tracks it.

        Changes are first reduced to one per entry and tick, so an entry never has more intervals
        than its feed has ticks.
        """
        entries = self.history.entries.filter(
            is_top_level() & self.history.accept(F.col("path"))
        )
        entry_cols = ["entry_id", "feed_id", "visible_ms"]
        changes = self.changes.filter("kind IN ('touch', 'delete')")
        events = lookup(
            changes,
            entries.select(*entry_cols),
            ["entry_id"],
            "inner",
            spread_by="at_ms",
        ).selectExpr(
            *entry_cols,
            "at_ms",
            "struct(kind = 'delete' AS deleted, true AS changed, at_ms AS mtime_ms) AS state",
        )
        initial_states = entries.selectExpr(
            *entry_cols,
            f"{-NEVER_SENTINEL} AS at_ms",
            "struct(false AS deleted, false AS changed, mtime_ms) AS state",
        )
        entry_window = "OVER (PARTITION BY entry_id ORDER BY seen_tick)"
        states = (
            _with_first_visible_ticks(
                self._with_clock(events.unionByName(initial_states)), seen_tick="at_ms"
            )
            .filter("seen_tick <= last_tick")
            .groupBy(*entry_cols, "seen_tick")
            .agg(F.expr("max(state) AS state"))
            .selectExpr(
                *entry_cols,
                "seen_tick",
                "state.mtime_ms",
                f"any(state.deleted) {entry_window} AS deleted",
                f"lead(seen_tick) {entry_window} - 1 AS seen_until",
            )
        )
        intervals = (
            _with_first_visible_ticks(
                self._with_clock(states), listed_tick="visible_ms"
            )
            .filter("NOT deleted AND mtime_ms > cutoff_ms")
            .withColumn(
                "due_tick", F.greatest("seen_tick", "listed_tick", tick_of("mtime_ms"))
            )
            .withColumn("first_tick", F.expr(_next_available_tick_sql("due_tick")))
            .withColumn(
                "final_tick",
                F.least(
                    "seen_until",
                    "last_tick",
                    ticks_elapsed("mtime_ms + horizon_ms - 1"),
                ),
            )
            .filter("first_tick <= final_tick")
        )
        return intervals.groupBy("entry_id", "feed_id").agg(
            F.expr(
                "sort_array(collect_list(struct(first_tick, final_tick, mtime_ms))) AS chances"
            )
        )

    def _take_chances(
        self, candidates: DataFrame, versions: set[tuple[int, int]]
    ) -> DataFrame:
        """Compute admissions from candidate intervals, assuming the feeds have the given versions."""
        versions_df = create_local_df(
            candidates.sparkSession, versions, "feed_id long, version long"
        )
        per_feed = versions_df.groupBy("feed_id").agg(
            F.expr("sort_array(collect_list(version)) AS versions")
        )
        tick_sql = "greatest(chance.first_tick, so_far.forgotten_at)"
        expiry_sql = f"coalesce(get(filter(versions, later -> later > {tick_sql}), 0) + horizon_ticks, {NEVER_SENTINEL})"
        admissions_sql = f"""aggregate(
            chances,
            struct(0L AS forgotten_at, cast(array() AS array<struct<tick: long, mtime_ms: long>>) AS taken),
            (so_far, chance) -> if(
                {tick_sql} > chance.final_tick,
                so_far,
                struct({_next_available_tick_sql(expiry_sql)} AS forgotten_at,
                       array_append(so_far.taken, struct({tick_sql} AS tick, chance.mtime_ms AS mtime_ms)) AS taken))
        ).taken"""
        return (
            self._with_clock(candidates)
            .join(broadcast_settings(per_feed), "feed_id")
            .selectExpr(
                "entry_id",
                "feed_id",
                f"posexplode({admissions_sql}) AS (position, admission)",
            )
            .selectExpr(
                "entry_id",
                "admission.tick",
                "feed_id",
                "admission.mtime_ms",
                "position + 1L AS nth",
            )
        )


def _with_first_visible_ticks(df: DataFrame, **time_cols: str) -> DataFrame:
    """Add the first tick that runs at or after each time column, accounting for downtime in ``stops``."""
    rewind_sql = "(t, stop) -> if(t <= stop.to_ms, least(t, stop.from_ms), t)"
    adjusted_times = {
        name: F.expr(f"aggregate(reverse(stops), {col}, {rewind_sql})")
        for name, col in time_cols.items()
    }
    return df.withColumns(adjusted_times).withColumns(
        {name: tick_of(name) for name in time_cols}
    )


def _next_available_tick_sql(tick_sql: str) -> str:
    """Build SQL for the first tick at or after ``tick_sql`` with a successful directory listing."""
    return f"aggregate(blind, {tick_sql}, (k, span) -> if(span.from_tick <= k, greatest(k, span.to_tick), k))"
