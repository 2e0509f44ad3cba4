"""Publication audits: folders, empty files, non-atomic exports and files changed after publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.clock import tick_of
from holdover.functions.paths import is_folder_file, is_top_level, top_level_folder
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup


def summarize_folders(entries: DataFrame) -> DataFrame:
    """Compute totals per top-level folder ``path``, for the files read with it and for all its descendants."""
    descendants = entries.filter(~is_top_level()).withColumn(
        "is_read", is_folder_file()
    )
    return descendants.groupBy("feed_id", top_level_folder().alias("path")).agg(
        F.expr("count_if(is_read) AS n_files"),
        F.expr("sum(if(is_read, length, 0)) AS n_bytes"),
        F.expr("min(if(is_read, mtime_ms, NULL)) AS oldest_mtime_ms"),
        F.expr("count(*) AS n_below"),
        F.expr("sum(length) AS bytes_below"),
    )


def find_admitted_folders(history: History) -> DataFrame:
    """Return each folder admitted as a single entry, with totals for files read and entries ignored."""
    folders = history.admitted.filter("is_dir")
    return folders.join(
        summarize_folders(history.entries), ["feed_id", "path"], "left"
    ).selectExpr(
        "entry_id",
        "feed_id",
        "path",
        "version",
        "coalesce(n_files, 0) AS n_files",
        "coalesce(n_bytes, 0) AS n_bytes",
        "coalesce(n_below - n_files, 0) AS n_ignored",
        "oldest_mtime_ms",
    )


def find_empty_files(history: History) -> DataFrame:
    """Find zero-byte files, reporting whether their whole version is empty and how long it was served."""
    empty_flags = history.manifest.groupBy(*VERSION_KEY).agg(
        F.expr("every(length = 0) AS blanks_snapshot")
    )
    empty_files = history.join_per_version(
        history.manifest.filter("length = 0"), empty_flags
    )
    return history.with_version(
        empty_files, "until_tick - version + 1 AS n_ticks"
    ).select("entry_id", "feed_id", "path", "version", "blanks_snapshot", "n_ticks")


def find_non_atomic_exports(history: History, chunk_marker: str) -> DataFrame:
    """Find exports whose files were split across versions or only partially admitted.

    An export is a group of standalone files whose names share the prefix before ``chunk_marker``.
    Each tick that admits some of them replaces the earlier ones, so only the last batch remains.
    """
    chunks = history.judged.filter("NOT is_dir AND verdict != 'filtered'").filter(
        F.col("path").contains(chunk_marker)
    )
    per_version = chunks.groupBy(
        "feed_id",
        F.substring_index("path", chunk_marker, 1).alias("export_name"),
        F.expr("if(verdict = 'admitted', tick, NULL) AS version"),
    ).agg(F.expr("count(*) AS files"), F.expr("sum(length) AS bytes"))
    exports = per_version.groupBy("feed_id", "export_name").agg(
        F.expr("sum(files) AS n_files"),
        F.expr("sum(if(version IS NULL, 0, files)) AS n_admitted"),
        F.expr("count(version) AS n_versions"),
        F.expr("min(version) AS first_version"),
        F.expr("max(version) AS last_version"),
        F.expr("max_by(files, version) AS n_surviving"),
        F.expr("sum(bytes) - max_by(bytes, version) AS lost_bytes"),
    )
    return exports.filter("n_surviving < n_files")


def find_mutated_files(history: History, changes: DataFrame) -> DataFrame:
    """Find touch and delete events on published files and classify their impact.

    Snapshots read the producer's files in place, so a change to an ``in_force`` version alters
    the served data, and a change to a ``retained`` version breaks windows and restarts.
    """
    files = history.manifest.select("entry_id", *VERSION_KEY)
    file_changes = lookup(
        changes.distinct(),
        files,
        ["entry_id"],
        "inner",
        spread_by="at_ms",
        census=changes.select("entry_id"),
    )
    changes_with_clock = history.with_version(
        file_changes, "next_version", "horizon_ticks", "zero_ms", "slide_ms"
    )
    return changes_with_clock.withColumn("tick", tick_of("at_ms")).selectExpr(
        "entry_id",
        "kind",
        "at_ms",
        "feed_id",
        "version",
        "tick",
        """CASE WHEN tick <= version THEN 'before_read'
                WHEN next_version IS NULL OR tick < next_version THEN 'in_force'
                WHEN tick < next_version + horizon_ticks THEN 'retained'
                ELSE 'released' END AS impact""",
    )
