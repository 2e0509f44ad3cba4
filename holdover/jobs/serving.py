"""Serving tables that hold exactly one snapshot per feed."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.frames import pinned
from holdover.jobs.progress import (
    filter_unprocessed_rows,
    get_committed_ticks,
    build_tick_markers,
    get_pending_feeds,
)
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.serving import aggregate_by_version
from holdover.storage.table import Staged, StoredTable


class ServingTable:
    """A table in which a new version atomically replaces all rows of its feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, VERSION_KEY)

    def refresh(self, history: History, records: DataFrame) -> list[int]:
        """Serve each feed's latest version, skipping intermediate versions."""
        return self.serve(
            history, records, history.versions.filter("next_version IS NULL")
        )

    def follow(self, history: History, records: DataFrame) -> int:
        """Serve every pending version in order, and return the number of commits.

        Each commit advances all pending feeds by one version.
        """
        history = history.pinned()
        pending_versions = filter_unprocessed_rows(
            history, history.versions, self.table
        )
        batches = defaultdict(dict)
        row_number_sql = "row_number() OVER (PARTITION BY feed_id ORDER BY version)"
        for batch_number, feed_id, version in sorted(
            pending_versions.selectExpr(row_number_sql, *VERSION_KEY).collect()
        ):
            batches[batch_number][feed_id] = version
        self._switch(
            history.snapshots(records, only=pending_versions), list(batches.values())
        )
        return len(batches)

    def serve(
        self, history: History, records: DataFrame, versions: DataFrame
    ) -> list[int]:
        """Advance each feed to the given version if it is newer, and return the IDs of the updated feeds.

        The files of other feeds are not touched, and if nothing changed, nothing is written.
        """
        committed = get_committed_ticks(self.table)
        requested = versions.select(*VERSION_KEY).collect()
        updates = {
            feed_id: version
            for feed_id, version in requested
            if committed.get(feed_id, 0) < version
        }
        self._switch(
            history.snapshots(records, only=updates.items()),
            [updates] if updates else [],
        )
        return sorted(updates)

    def read(self) -> DataFrame:
        return self.table.read()

    def _switch(self, snapshots: DataFrame, batches: list[dict[int, int]]) -> None:
        """Stage the snapshots in one write, then commit each ``{feed_id: version}`` batch in order."""
        if batches or not self.table.exists:
            staged = self.table.stage(snapshots)
            for batch in batches or [{}]:
                self._commit(staged, batch)

    def _commit(self, staged: Staged, versions: dict[int, int]) -> None:
        self.table.commit(
            staged.only(lambda part: part["version"] == versions.get(part["feed_id"])),
            drop=lambda part: part["feed_id"] in versions,
            marks=build_tick_markers(versions.items()),
        )


@dataclass(frozen=True)
class QualityThresholds:
    """Data quality thresholds that a version must meet to be served.

    A version is ``dirty`` if more than one in ``bad_one_in`` records match the SQL condition
    ``bad_record``, and ``shrunk`` if its row count dropped by more than a factor of ``max_shrink``
    since the last promoted version.
    """

    bad_record: str
    bad_one_in: int = 10
    max_shrink: int = 2

    def verdicts(self, counts: DataFrame) -> DataFrame:
        """Add ``verdict`` and ``serving_version`` based on each version's ``n_rows`` and ``n_bad``.

        Each result depends on the previous ones, so a feed's versions are aggregated in order. The
        aggregation runs over one small struct per version, never over individual records.
        """
        merge_sql = f"""(so_far, v) -> if(
            v.n_rows > 0 AND {self.bad_one_in} * v.n_bad <= v.n_rows AND {self.max_shrink} * v.n_rows >= so_far.n_rows,
            struct(v.n_rows AS n_rows, array_append(so_far.promoted, v.version) AS promoted),
            so_far)"""
        initial_sql = "struct(0L AS n_rows, cast(array() AS array<long>) AS promoted)"
        promoted_df = (
            counts.groupBy("feed_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(version, n_rows, n_bad))) AS versions"
                )
            )
            .selectExpr(
                "feed_id",
                f"explode(aggregate(versions, {initial_sql}, {merge_sql}).promoted) AS version",
                "true AS promoted",
            )
        )
        return counts.join(promoted_df, VERSION_KEY, "left").selectExpr(
            *VERSION_KEY,
            "n_rows",
            "n_bad",
            f"""CASE WHEN promoted THEN 'promoted'
                     WHEN n_rows = 0 THEN 'empty'
                     WHEN {self.bad_one_in} * n_bad > n_rows THEN 'dirty'
                     ELSE 'shrunk' END AS verdict""",
            "max(if(promoted, version, NULL)) OVER (PARTITION BY feed_id ORDER BY version) AS serving_version",
        )


class ValidatedServingTable:
    """A serving table that promotes versions that pass validation and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str, thresholds: QualityThresholds):
        self._guard = thresholds
        self._counts = StoredTable(
            spark,
            f"{folder}/counts",
            schema="feed_id long, version long, n_rows long, n_bad long",
        )
        self.serving = ServingTable(spark, f"{folder}/serving")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def refresh(self, history: History, records: DataFrame) -> DataFrame:
        """Validate the versions that are new since the last run, and return all validation results to date."""
        history = history.pinned()
        if pending_feeds := get_pending_feeds(history, self._counts):
            new_df = history.snapshots(
                records,
                only=filter_unprocessed_rows(history, history.versions, self._counts),
            )
            metrics = aggregate_by_version(
                history,
                new_df,
                n_rows="count(*)",
                n_bad=f"count_if({self._guard.bad_record})",
            )
            counts = filter_unprocessed_rows(
                history, metrics.select(*VERSION_KEY, "n_rows", "n_bad"), self._counts
            )
            self._counts.commit(counts, marks=build_tick_markers(pending_feeds.items()))
        validation_df = pinned(self._guard.verdicts(self._counts.read()), "verdicts")
        if pending_feeds := get_pending_feeds(history, self.quarantine):
            rejected_df = filter_unprocessed_rows(
                history, validation_df.filter("verdict != 'promoted'"), self.quarantine
            )
            self.quarantine.commit(
                history.snapshots(records, only=rejected_df),
                marks=build_tick_markers(pending_feeds.items()),
            )
        promoted_df = history.with_clock(validation_df).filter(
            "verdict = 'promoted' AND version <= last_tick"
        )
        self.serving.serve(
            history,
            records,
            promoted_df.groupBy("feed_id").agg(F.expr("max(version) AS version")),
        )
        return validation_df
