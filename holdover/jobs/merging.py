"""Upsert full snapshots into a keyed table, soft-deleting keys that are no longer present."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.jobs.progress import filter_unprocessed_rows, build_tick_markers
from holdover.operators.history import History
from holdover.operators.keyed import get_latest_per_key
from holdover.storage.table import Part, StoredTable


class UpsertTable:
    """A table with one row of latest values for every feed and key ever published.

    ``first_version`` and ``last_version`` are the earliest and latest versions containing the
    key. ``deleted_version`` is the version that removed it, or null while it is active.
    ``n_updates`` counts the versions that changed its values.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, value_columns: Sequence[str]
    ):
        self.table = StoredTable(spark, path, ["feed_id"])
        self._key = key
        self._values = list(value_columns)

    def merge(self, history: History, records: DataFrame) -> list[int]:
        """Merge all versions newer than the last merged one, and return the IDs of the updated feeds.

        Pending versions are merged in one batch to avoid rewriting the table for each version.
        """
        history = history.pinned()
        pending_versions = filter_unprocessed_rows(
            history, history.versions, self.table
        )
        latest_versions = dict(
            pending_versions.groupBy("feed_id").max("version").collect()
        )
        if not latest_versions and self.table.exists:
            return []
        deduped_df = get_latest_per_key(
            history.snapshots(records, only=pending_versions), self._key, self._values
        )
        state_df = deduped_df.selectExpr(
            "* EXCEPT (version)", "version AS first_version", "version AS last_version"
        )
        state_df = state_df.withColumn("n_updates", F.expr("0L"))

        def is_affected(part: Part) -> bool:
            return part["feed_id"] in latest_versions

        if self.table.exists:
            state_df = state_df.unionByName(
                self.table.read(is_affected).drop("deleted_version")
            )
        self.table.commit(
            self._combine(history, state_df),
            drop=is_affected,
            marks=build_tick_markers(latest_versions.items()),
        )
        return sorted(latest_versions)

    def read(self) -> DataFrame:
        return self.table.read()

    def _combine(self, history: History, state_df: DataFrame) -> DataFrame:
        """Aggregate each key's existing row and new rows (at most one per version) into a single row."""
        record = f"struct({', '.join(self._values)})"
        has_changed = F.expr(
            f"lag({record}) OVER (PARTITION BY feed_id, {self._key} ORDER BY last_version) != {record}"
        )
        merged_df = (
            state_df.withColumn("changed", has_changed)
            .groupBy("feed_id", self._key)
            .agg(
                F.expr(f"max_by({record}, last_version) AS record"),
                F.expr("min(first_version) AS first_version"),
                F.expr("max(last_version) AS version"),
                F.expr("sum(n_updates) + count_if(changed) AS n_updates"),
            )
        )
        return history.with_version(
            merged_df, "next_version AS deleted_version"
        ).selectExpr(
            "feed_id",
            self._key,
            "record.*",
            "first_version",
            "version AS last_version",
            "deleted_version",
            "n_updates",
        )
