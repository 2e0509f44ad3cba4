"""Process a stream of file arrival notifications, for directories too large to list on every tick."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.paths import is_folder_file, top_level_folder
from holdover.jobs.progress import (
    filter_unprocessed_rows,
    build_tick_markers,
    get_pending_feeds,
)
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup
from holdover.operators.keyed import get_latest_per_key
from holdover.operators.windows import (
    TickWindows,
    summarize_snapshots,
    compute_version_weights,
)
from holdover.sources.tables import SCHEMAS, Tables
from holdover.storage.table import every_part
from holdover.streaming.batches import Batch
from holdover.streaming.feeds import Feeds, StreamJob


class ArrivalNoticeJob(StreamJob):
    """Base job for the directory entry stream. Admission depends only on each notification's own values."""

    source = "dir_entries"
    time_column = "visible_ms"
    kinds = ()
    # A nested file is admitted with its parent folder, regardless of its own timestamps.
    due_ms = "if(contains(path, '/'), zero_ms, greatest(mtime_ms, visible_ms))"
    unique_by = ("entry_id",)
    columns = (
        "entry_id",
        "feed_id",
        "path",
        "is_dir",
        "mtime_ms",
        "visible_ms",
        "length",
    )

    def history_of(self, entries_df: DataFrame, feeds: Feeds) -> History:
        return replace(self.history(feeds, *self.kinds), entries=entries_df)


class VersionLog(ArrivalNoticeJob):
    """Maintains one row of totals per version from notifications that may arrive out of order.

    A file's notification may precede its folder's. Each batch therefore stores one row per folder
    it references, and files are counted toward a version once both notifications have arrived.
    """

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._folders = self.table("folders")
        self._versions = self.table(
            "versions",
            "feed_id long, version long, n_entries long, n_files long, n_bytes long, newest_mtime_ms long",
        )

    def process(self, batch: Batch) -> None:
        admitted_df = self.history_of(batch.rows, batch.clocks).admitted
        batch.commit(self._folders, _aggregate_folder_updates(batch.rows, admitted_df))
        top_level_df = admitted_df.selectExpr(
            *VERSION_KEY,
            "1L AS n_entries",
            "if(is_dir, 0L, 1L) AS n_files",
            "if(is_dir, 0L, length) AS n_bytes",
            "mtime_ms AS newest_mtime_ms",
        )
        increments_df = top_level_df.unionByName(
            self._newly_attached_files(batch), allowMissingColumns=True
        )
        batch.commit(
            self._versions,
            _aggregate_version_totals(self._versions.read().unionByName(increments_df)),
            drop=every_part,
        )

    def result(self) -> DataFrame:
        """Return the version table, including the empty initial version of feeds with no notifications."""
        initial_versions_df = self.tables.read("feeds").selectExpr(
            "feed_id", "1L AS version"
        )
        totals_df = _aggregate_version_totals(
            self._versions.read().unionByName(
                initial_versions_df, allowMissingColumns=True
            )
        )
        next_version_expr = (
            "lead(version) OVER (PARTITION BY feed_id ORDER BY version) AS next_version"
        )
        return totals_df.selectExpr(
            *VERSION_KEY,
            next_version_expr,
            "n_entries",
            "n_files",
            "n_bytes",
            "newest_mtime_ms",
        )

    def _newly_attached_files(self, batch: Batch) -> DataFrame:
        updates_df = self._folders.read(lambda part: part["batch"] == batch.id)
        previous_df = self._folders.read(lambda part: part["batch"] < batch.id)
        previous_df = previous_df.join(updates_df, ["feed_id", "folder"], "left_semi")
        combined_df = updates_df.withColumn("is_new", F.lit(True)).unionByName(
            previous_df.withColumn("is_new", F.lit(False))
        )
        folder_is_new = "any(is_new AND version IS NOT NULL)"
        increments_df = combined_df.groupBy("feed_id", "folder").agg(
            F.expr("max(version) AS version"),
            *(
                F.expr(
                    f"if({folder_is_new}, sum({name}), sum(if(is_new, {name}, 0))) AS {name}"
                )
                for name in ("n_files", "n_bytes")
            ),
        )
        return increments_df.filter("version IS NOT NULL").drop("folder")


class SnapshotWindows(ArrivalNoticeJob):
    """Aggregates each SKU's price over sliding windows of price feed snapshots.

    The stream stores the relevant notifications. :meth:`close_windows` then emits the windows
    that have ended by each feed's ``last_tick`` and evicts versions that no open window needs.
    Call it only after all notifications up to that tick have been processed.
    """

    kinds = ("prices",)

    def __init__(self, tables: Tables, folder: str, windows: TickWindows):
        super().__init__(tables, folder)
        self._windows = windows
        self.retained = self.table("retained", SCHEMAS["dir_entries"])
        self._output = self.table("windows")

    def process(self, batch: Batch) -> None:
        history = self.history_of(batch.rows, batch.clocks)
        nested_files_df = history.with_clock(batch.rows.filter(is_folder_file()))
        batch.commit(
            self.retained,
            history.admitted.select(*self.columns).union(
                nested_files_df.select(*self.columns)
            ),
        )

    def close_windows(self) -> DataFrame:
        """Emit the windows that have ended since the last call, and return all windows emitted so far."""
        feeds = self.settle()
        history = self.history_of(self.retained.read(), feeds)
        weights_df = filter_unprocessed_rows(
            history,
            compute_version_weights(history, self._windows),
            self._output,
            "end_tick",
        )
        prices_df = get_latest_per_key(
            history.snapshots(self.tables.read("price_rows")),
            "sku",
            ["price"],
            versions_together=True,
        )
        tick_markers = build_tick_markers(
            get_pending_feeds(history, self._output).items()
        )
        weighted_df = history.join_per_tick(
            prices_df, weights_df, on=VERSION_KEY, copies=self._windows.length
        )
        self._output.commit(
            summarize_snapshots(weighted_df, "sku", "price"), marks=tick_markers
        )
        self._release(
            history,
            history.versions.filter(
                F.col("next_version") <= self._windows.first_open_tick()
            ),
        )
        return self._output.read()

    def _release(self, history: History, expired_versions_df: DataFrame) -> None:
        expired_entries_df = history.join_per_version(
            history.admitted, expired_versions_df.select(*VERSION_KEY), "left_semi"
        )
        expired_paths_df = expired_entries_df.selectExpr(
            "feed_id", "path AS top", "true AS is_released"
        )
        entries_df = history.entries.withColumn("top", top_level_folder())
        entries_df = lookup(
            entries_df, expired_paths_df, ["feed_id", "top"], spread_by="entry_id"
        )
        self.retained.commit(
            entries_df.filter("is_released IS NULL").select(*self.columns),
            drop=every_part,
        )
        self.retained.vacuum()


def _aggregate_folder_updates(
    entries_df: DataFrame, admitted_df: DataFrame
) -> DataFrame:
    """Aggregate the batch's file count and size per folder, with the folder's version if admitted in this batch."""
    folders_df = admitted_df.filter("is_dir").selectExpr(
        "feed_id", "path AS folder", "version"
    )
    files_df = entries_df.filter(is_folder_file()).select(
        "feed_id", top_level_folder().alias("folder"), "length"
    )
    return (
        folders_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("feed_id", "folder")
        .agg(
            F.expr("max(version) AS version"),
            F.expr("count(length) AS n_files"),
            F.expr("sum(length) AS n_bytes"),
        )
    )


def _aggregate_version_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*VERSION_KEY).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_entries", "n_files", "n_bytes")
        ),
        F.expr("max(newest_mtime_ms) AS newest_mtime_ms"),
    )
