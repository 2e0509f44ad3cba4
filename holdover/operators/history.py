"""Feed version history: versions derived from directory entries, and the active snapshot at each tick."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdover.frames import explode_longs, create_local_df, pinned
from holdover.functions.clock import tick_of, ticks_elapsed, time_of
from holdover.functions.paths import (
    PathFilter,
    is_folder_file,
    is_top_level,
    not_hidden,
    top_level_folder,
)
from holdover.operators.admission import with_feed_limits, classify_entries
from holdover.operators.joins import (
    broadcast_settings,
    fits_broadcast,
    lookup,
    build_range_pruning_filter,
)
from holdover.storage.workspace import materialize

VERSION_KEY = ["feed_id", "version"]
TICK_KEY = ["feed_id", "tick"]
MAX_BROADCAST_TICKS = 1_000_000
MAX_BROADCAST_FILES = 2_000_000
MAX_BROADCAST_FOLDERS = 100_000
MAX_ID_RANGES = 1 << 16


@dataclass(frozen=True, eq=False)
class History:
    """Lazy DataFrames describing which files each feed served at each tick.

    Tick 1 and every tick that admits entries is a *version*. The records in a version's files
    are its *snapshot*, which stays *active* until the next version, with no expiry.

    ``feeds`` has one row of settings per watched directory and ``entries`` one row per file or
    folder; see :mod:`holdover.sources.tables` for their schemas.
    """

    feeds: DataFrame
    entries: DataFrame
    accept: PathFilter = not_hidden
    is_pinned: bool = False
    stores_manifest: bool = False

    def pinned(self, manifest: bool = False) -> "History":
        """Return an equivalent history that computes feeds and versions only once, for multi-step jobs.

        With ``manifest``, the file manifest is also computed once and materialized in the shared folder.
        """
        if self.is_pinned and (self.stores_manifest or not manifest):
            return self
        return replace(
            self,
            feeds=pinned(self.feeds, "feeds"),
            is_pinned=True,
            stores_manifest=manifest,
        )

    def until(self, tick: Column) -> "History":
        """Return the history as of an earlier tick, given as an expression over the feed's settings."""
        feeds = self.feeds.withColumn("last_tick", F.least("last_tick", tick))
        return replace(self, feeds=feeds.filter("last_tick >= 1"))

    def of_feeds(self, feed_ids: Iterable[int]) -> "History":
        """Return the history filtered to the given feeds."""
        feed_filter = F.col("feed_id").isin(list(feed_ids))
        return replace(
            self,
            feeds=self.feeds.filter(feed_filter),
            entries=self.entries.filter(feed_filter),
        )

    @cached_property
    def settings(self) -> list[Row]:
        """The collected rows of ``feeds``, sorted by ``feed_id``."""
        return sorted(self.feeds.collect(), key=lambda feed: feed.feed_id)

    @cached_property
    def clocks(self) -> DataFrame:
        """One row per feed, with its settings and derived admission limits."""
        return with_feed_limits(self.feeds)

    def with_clock(self, df: DataFrame) -> DataFrame:
        """Join rows to their feed's clock, dropping rows with no matching feed."""
        return df.join(self._shared_clocks, "feed_id")

    def for_each_feed(self, df: DataFrame) -> DataFrame:
        """Replicate rows once per feed, setting ``feed_id``, for tables that apply to all facts."""
        return df.withColumn(
            "feed_id", explode_longs(feed.feed_id for feed in self.settings)
        )

    def join_per_tick(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "inner",
        on: Sequence[str] = TICK_KEY,
        copies: int = 1,
    ) -> DataFrame:
        """Join ``df`` to a narrow table that has at most ``copies`` rows per tick."""
        return _broadcast_or_salted_join(df, table, on, how, copies * self._n_ticks)

    def join_per_version(
        self, df: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a narrow table that has at most one row per version."""
        return _broadcast_or_salted_join(
            df, table, VERSION_KEY, how, self._most_versions
        )

    @cached_property
    def judged(self) -> DataFrame:
        """Every top-level entry with its feed's clock, its due ``tick`` and its ``verdict``."""
        return classify_entries(
            self.with_clock(self.entries.filter(is_top_level())), self.accept
        )

    @cached_property
    def admitted(self) -> DataFrame:
        """The admitted top-level entries, with the ``version`` that they belong to."""
        return self.judged.filter("verdict = 'admitted'").withColumnRenamed(
            "tick", "version"
        )

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per file in each version. ``folder_id`` is set for files inside an admitted folder."""
        columns = ["entry_id", "feed_id", "version", "path", "mtime_ms", "length"]
        top_level_files = self.admitted.filter("NOT is_dir").selectExpr(
            *columns, "bigint(NULL) AS folder_id"
        )
        folders = self.admitted.filter("is_dir").selectExpr(
            "feed_id", "path AS folder", "entry_id AS folder_id", "version"
        )
        folder_files = self.entries.filter(is_folder_file()).withColumn(
            "folder", top_level_folder()
        )
        if (
            self.is_pinned
            and not fits_broadcast(folders)
            and self._n_folders() <= MAX_BROADCAST_FOLDERS
        ):
            admitted_folder_files = folder_files.join(
                F.broadcast(folders), ["feed_id", "folder"]
            )
        else:
            admitted_folder_files = lookup(
                folder_files,
                folders,
                ["feed_id", "folder"],
                "inner",
                spread_by="entry_id",
            )
        files = top_level_files.unionByName(
            admitted_folder_files.select(*columns, "folder_id")
        )
        return materialize(files, "manifest") if self.stores_manifest else files

    @cached_property
    def versions(self) -> DataFrame:
        """One row per version, with its feed's clock.

        ``ordinal`` numbers a feed's ``n_versions`` versions from 1, and ``until_tick`` is the
        last tick at which the version is active. ``n_entries``, ``n_folders`` and
        ``newest_mtime_ms`` describe the top-level entries that it admitted.
        """
        first_ticks = self.feeds.selectExpr(
            "feed_id", "1L AS version", "bigint(NULL) AS mtime_ms", "false AS is_dir"
        )
        arrivals = self.admitted.select(*first_ticks.columns).unionByName(first_ticks)
        version_stats = arrivals.groupBy(*VERSION_KEY).agg(
            F.expr("count(mtime_ms) AS n_entries"),
            F.expr("count_if(is_dir) AS n_folders"),
            F.expr("max(mtime_ms) AS newest_mtime_ms"),
        )
        feed_window = "OVER (PARTITION BY feed_id ORDER BY version)"
        versions = self.with_clock(version_stats).selectExpr(
            "*",
            f"row_number() {feed_window} AS ordinal",
            "int(count(*) OVER (PARTITION BY feed_id)) AS n_versions",
            f"lead(version) {feed_window} AS next_version",
            f"coalesce(lead(version) {feed_window} - 1, last_tick) AS until_tick",
        )
        return pinned(versions, "versions") if self.is_pinned else versions

    @cached_property
    def timeline(self) -> DataFrame:
        """One row per feed and tick, with ``tick_ms`` and the active ``version``."""
        ticks = self.versions.withColumn(
            "tick", F.expr("explode(sequence(version, until_tick))")
        )
        return ticks.select(
            "feed_id", "tick", time_of("tick").alias("tick_ms"), "version"
        )

    def with_version(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add expressions over :attr:`versions` to rows that have ``feed_id`` and ``version``."""
        return self.join_per_version(
            df, self.versions.selectExpr(*VERSION_KEY, *columns)
        )

    def snapshots(
        self,
        records: DataFrame,
        only: DataFrame | Iterable[tuple[int, int]] | None = None,
        file_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``feed_id`` and ``version`` to records by joining them to the manifest on ``entry_id``.

        Each record appears once, however many ticks serve it; records from files that were never
        admitted are dropped. ``only`` selects (feed_id, version) pairs before the records are joined,
        and ``file_columns`` are additional narrow expressions over the manifest to include.

        Before a large records table is scanned, the files are counted. Their ID ranges are pushed down
        to the scan, and if there are few enough files to broadcast, no records are shuffled.
        """
        files = self.manifest.selectExpr("entry_id", *VERSION_KEY, *file_columns)
        if only is not None:
            if not isinstance(only, DataFrame):
                only = create_local_df(
                    records.sparkSession, only, "feed_id long, version long"
                )
            files = self.join_per_version(files, only.select(*VERSION_KEY), "left_semi")
        if not fits_broadcast(records):
            range_aggs = (
                F.expr("min(entry_id) AS low"),
                F.expr("max(entry_id) AS high"),
                F.expr("count(*) AS n_files"),
            )
            id_ranges = (
                files.groupBy(F.pmod(F.xxhash64(*VERSION_KEY), F.lit(MAX_ID_RANGES)))
                .agg(*range_aggs)
                .collect()
            )
            records = records.filter(
                build_range_pruning_filter(
                    "entry_id",
                    [(id_range.low, id_range.high) for id_range in id_ranges],
                )
            )
            if sum(id_range.n_files for id_range in id_ranges) <= MAX_BROADCAST_FILES:
                return records.join(F.broadcast(files), "entry_id")
        salt_col = "line_no" if "line_no" in records.columns else "entry_id"
        return lookup(records, files, ["entry_id"], "inner", spread_by=salt_col)

    def in_force(
        self, facts: DataFrame, time_expr: str = "arrived_ms", keep_late: bool = False
    ) -> DataFrame:
        """Add the ``tick`` that ingests each fact, and the ``version`` active at that tick.

        That version may have arrived after the fact, within the same tick; :meth:`served_at`
        never looks ahead. Facts after the last tick are dropped, or assigned to the last tick
        if ``keep_late`` is set.
        """
        tick = (
            F.least(tick_of(time_expr), "last_tick")
            if keep_late
            else tick_of(time_expr)
        )
        return self._at_tick(facts, tick, "inner")

    def served_at(self, facts: DataFrame, time_expr: str) -> DataFrame:
        """Add the latest ``tick`` as of each fact's timestamp, and the ``version`` it served.

        The version is null before tick 1 and for a null timestamp.
        """
        tick = F.when(
            F.expr(f"({time_expr}) IS NOT NULL"),
            F.least(ticks_elapsed(time_expr), "last_tick"),
        )
        return self._at_tick(facts, tick, "left")

    @cached_property
    def _shared_clocks(self) -> DataFrame:
        return broadcast_settings(self.clocks)

    @cached_property
    def _n_ticks(self) -> int:
        return sum(feed.last_tick for feed in self.settings)

    @cached_property
    def _most_versions(self) -> int:
        """Upper bound on the version count. Runs an exact count only if the tick count exceeds the broadcast limit."""
        return (
            self._n_ticks
            if self._n_ticks <= MAX_BROADCAST_TICKS
            else self.versions.count()
        )

    def _n_folders(self) -> int:
        return (
            self.versions.coalesce(1)
            .selectExpr("coalesce(sum(n_folders), 0)")
            .first()[0]
        )

    def _at_tick(self, facts: DataFrame, tick: Column, how: str) -> DataFrame:
        facts_with_tick = self.with_clock(facts).select(
            *facts.columns, tick.alias("tick")
        )
        return self.join_per_tick(facts_with_tick, self.timeline.drop("tick_ms"), how)


def _broadcast_or_salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, n_rows: int
) -> DataFrame:
    """Broadcast the table if it is small. Otherwise salt the join for skew, since one version may serve most rows."""
    if n_rows <= MAX_BROADCAST_TICKS:
        return df.join(F.broadcast(table), list(on), how)
    joined = lookup(
        df, table, on, how, spread_by="spark_partition_id()", growth=math.inf
    )
    return joined.select(*on, *joined.drop(*on).columns)
