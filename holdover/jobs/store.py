"""A store of historical snapshots with batch backfill, retention and compaction."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.frames import as_schema, create_local_df
from holdover.jobs.progress import (
    filter_unprocessed_rows,
    build_tick_markers,
    get_pending_feeds,
)
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import broadcast_settings
from holdover.parallel import run_in_parallel
from holdover.storage.table import Part, StoredTable, every_part

SMALL_FILE_BYTES = 16 << 20

MANIFEST_SCHEMA = "entry_id long, feed_id long, version long, path string, mtime_ms long, length long, folder_id long"
TIMELINE_SCHEMA = "feed_id long, tick long, tick_ms long, version long"
REPORT_SCHEMA = (
    f"{TIMELINE_SCHEMA}, n_new_files long, n_files long, n_bytes long, n_rows long"
)


class SnapshotStore:
    """Manages the ``manifest``, ``timeline``, ``report`` and ``snapshots/<kind>`` tables under a directory.

    Records are stored once, partitioned by feed and version; the timeline maps ticks to versions.
    Each table tracks its own progress, so a run appends only missing data.
    """

    def __init__(self, spark: SparkSession, folder: str, kinds: list[str]):
        self._spark = spark
        self.manifest = StoredTable(spark, f"{folder}/manifest", schema=MANIFEST_SCHEMA)
        self.timeline = StoredTable(spark, f"{folder}/timeline", schema=TIMELINE_SCHEMA)
        self.report = StoredTable(spark, f"{folder}/report", schema=REPORT_SCHEMA)
        self.snapshots = {
            kind: StoredTable(spark, f"{folder}/snapshots/{kind}", VERSION_KEY)
            for kind in kinds
        }

    def backfill(
        self, history: History, records_by_kind: Mapping[str, DataFrame]
    ) -> None:
        """Backfill each feed through its last tick. ``records_by_kind`` maps each feed kind to its records."""
        history = history.pinned()

        def write_snapshots(kind: str) -> None:
            table = self.snapshots[kind]
            pending_versions = filter_unprocessed_rows(
                history, history.versions.filter(F.col("kind") == kind), table
            )
            self._extend(
                table,
                history,
                history.snapshots(records_by_kind[kind], only=pending_versions),
            )

        write_tasks = [
            partial(
                self._extend, self.manifest, history, history.manifest, new_by="version"
            ),
            partial(
                self._extend, self.timeline, history, history.timeline, new_by="tick"
            ),
            *(partial(write_snapshots, kind) for kind in self.snapshots),
        ]
        run_in_parallel(self._spark, write_tasks)
        self._extend(self.report, history, self._tick_report(history), new_by="tick")

    def snapshot(self, kind: str, feed_id: int, tick: int) -> DataFrame:
        """Return a feed's snapshot as of a stored tick, reading only that version's partition."""
        tick_row = (
            self.timeline.read()
            .filter(f"feed_id = {feed_id} AND tick = {tick}")
            .first()
        )
        if tick_row is None:
            raise LookupError(f"tick {tick} of feed {feed_id} is not in the store")
        return self.snapshots[kind].read(
            lambda part: (part["feed_id"], part["version"])
            == (feed_id, tick_row.version)
        )

    def versions(self) -> DataFrame:
        """Return one row per stored version, with its size and the first and last stored ticks it was active."""
        return (
            self.report.read()
            .groupBy(*VERSION_KEY, "n_files", "n_bytes", "n_rows")
            .agg(F.expr("min(tick) AS from_tick"), F.expr("max(tick) AS until_tick"))
        )

    def maintain(self, history: History, keep_ms: int) -> list[str]:
        """Drop expired ticks and versions, and compact small files.

        Retains the last ``keep_ms`` of stored ticks, or one horizon if that is longer, along with
        every version active at a retained tick. Returns the dropped directories that remain on disk
        because an earlier run wrote them; see :meth:`StoredTable.vacuum`.
        """
        retention_ticks = f"greatest(horizon_ticks, ({keep_ms}L - 1) div slide_ms + 1)"
        ticks = history.with_clock(self.report.read()).withColumn(
            "kept",
            F.expr(f"tick > max(tick) OVER (PARTITION BY feed_id) - {retention_ticks}"),
        )
        retention_df = ticks.groupBy("feed_id").agg(
            F.expr("min(if(kept, tick, NULL)) AS oldest_tick"),
            F.expr("min(if(kept, version, NULL)) AS oldest_version"),
            F.expr("every(kept) AS all_kept"),
        )
        cutoffs = retention_df.filter("NOT all_kept").drop("all_kept").collect()
        cutoffs_df = create_local_df(
            self._spark, cutoffs, "feed_id long, oldest_tick long, oldest_version long"
        )
        oldest_versions = {feed.feed_id: feed.oldest_version for feed in cutoffs}

        def apply_retention(table: StoredTable, is_expired: str) -> None:
            if cutoffs or len(table.parts) > 1:
                df = table.read()
                retained_df = df.join(
                    broadcast_settings(cutoffs_df), "feed_id", "left"
                ).filter(f"({is_expired}) IS NOT TRUE")
                table.commit(
                    retained_df.select(*df.columns).hint("rebalance"), drop=every_part
                )

        # Update the timeline first so no stored tick references a dropped version. Update the report
        # last so a retry after a partial failure computes the same cutoffs.
        apply_retention(self.timeline, "tick < oldest_tick")
        apply_retention(self.manifest, "version < oldest_version")
        for table in self.snapshots.values():
            if cutoffs:
                table.commit(
                    drop=lambda part: part["version"]
                    < oldest_versions.get(part["feed_id"], 0)
                )
            _compact_small_files(table)
        apply_retention(self.report, "tick < oldest_tick")
        tables = [self.timeline, self.manifest, self.report, *self.snapshots.values()]
        return [folder for table in tables for folder in table.vacuum()]

    def _extend(
        self,
        table: StoredTable,
        history: History,
        df: DataFrame,
        new_by: str | None = None,
    ) -> None:
        pending_feeds = get_pending_feeds(history, table)
        if pending_feeds or not table.exists:
            new_df = (
                df
                if new_by is None
                else filter_unprocessed_rows(history, df, table, new_by)
            )
            table.commit(new_df, marks=build_tick_markers(pending_feeds.items()))

    def _tick_report(self, history: History) -> DataFrame:
        """Build the report for all stored ticks. Row counts only require reading the file footers."""
        combined_df = self.manifest.read().selectExpr(*VERSION_KEY, "length")
        for table in self.snapshots.values():
            combined_df = combined_df.unionByName(
                table.read().select(*VERSION_KEY), allowMissingColumns=True
            )
        version_sizes = combined_df.groupBy(*VERSION_KEY).agg(
            F.expr("count(length) AS n_files"),
            F.expr("sum(length) AS n_bytes"),
            F.expr("count_if(length IS NULL) AS n_rows"),
        )
        ticks = history.join_per_version(
            self.timeline.read(), version_sizes, "left"
        ).fillna(0)
        return ticks.withColumn(
            "n_new_files", F.expr("if(tick = version, n_files, 0)")
        ).to(as_schema(REPORT_SCHEMA))


def _compact_small_files(table: StoredTable) -> None:
    """Compact versions that span multiple files averaging less than ``SMALL_FILE_BYTES``."""
    if not table.parts:
        return
    has_small_files = F.expr(
        f"count(*) > 1 AND avg(length) < {SMALL_FILE_BYTES} AS small"
    )
    file_stats = table.files().groupBy(*VERSION_KEY).agg(has_small_files)
    versions_to_compact = set(
        map(tuple, file_stats.filter("small").select(*VERSION_KEY).collect())
    )
    if versions_to_compact:

        def needs_compaction(part: Part) -> bool:
            return (part["feed_id"], part["version"]) in versions_to_compact

        # Rebalancing coalesces a small version into one file and splits a large one across tasks.
        table.commit(
            table.read(needs_compaction).hint("rebalance", *VERSION_KEY),
            drop=needs_compaction,
        )
