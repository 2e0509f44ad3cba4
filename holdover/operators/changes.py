"""Change detection between successive snapshots of a feed.

The inputs have one row per version and key, so a key's window partition has no more rows than the
feed has versions. One such window replaces a join of every snapshot with the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.clock import time_of
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.serving import aggregate_by_version

# Options that ensure distinct records serialize to distinct JSON strings.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def build_change_feed(
    history: History, keyed_snapshots: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` rows that turn each version into the next.

    Each value column appears as ``old_<name>`` (null for inserts) and ``new_<name>`` (null for deletes).
    """
    key_window = f"OVER (PARTITION BY feed_id, {key} ORDER BY version)"
    record_expr = f"struct({', '.join(value_cols)})"
    with_previous = history.with_version(keyed_snapshots, "next_version").selectExpr(
        *VERSION_KEY,
        key,
        "next_version",
        f"{record_expr} AS record",
        f"if(lag(next_version) {key_window} = version, lag({record_expr}) {key_window}, NULL) AS previous",
        f"lead(version) {key_window} IS DISTINCT FROM next_version AS leaves",
    )
    changes = with_previous.selectExpr(
        "feed_id",
        key,
        """stack(
            2,
            version, CASE WHEN previous IS NULL THEN 'insert' WHEN previous != record THEN 'update' END,
            previous, record,
            next_version, if(leaves, 'delete', NULL),
            record, NULL
        ) AS (version, change, old, new)""",
    )
    value_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in value_cols
        for side in ("old", "new")
    ]
    return changes.filter("change IS NOT NULL").selectExpr(
        *VERSION_KEY, key, "change", *value_exprs
    )


def diff_line_counts(history: History, lines: DataFrame) -> DataFrame:
    """Diff snapshots without a key, returning each ``value`` whose occurrence count changed in a version."""
    counts = lines.groupBy(*VERSION_KEY, "value").agg(F.expr("count(*) AS n"))
    return build_change_feed(history, counts, "value", ["n"]).selectExpr(
        *VERSION_KEY,
        "value",
        "coalesce(old_n, 0) AS n_before",
        "coalesce(new_n, 0) AS n_after",
    )


def build_validity_intervals(
    history: History, keyed_snapshots: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one SCD Type 2 row per run of consecutive versions in which a key has the same values.

    ``valid_to_ms`` is exclusive, and null for intervals that are still open.
    """
    key_window = f"OVER (PARTITION BY feed_id, {key} ORDER BY version)"
    record_expr = f"struct({', '.join(value_cols)})"
    is_unchanged = f"lag(next_version) {key_window} = version AND lag({record_expr}) {key_window} = {record_expr}"
    intervals = (
        history.with_version(keyed_snapshots, "next_version")
        .withColumn("opens", F.expr(f"if({is_unchanged}, NULL, version)"))
        .withColumn("first_version", F.expr(f"max(opens) {key_window}"))
        .groupBy("feed_id", key, "first_version", *value_cols)
        .agg(
            F.expr("max_by(next_version, version) AS end_version"),
            F.expr("count(*) AS n_versions"),
        )
    )
    return history.with_clock(intervals).select(
        "feed_id",
        key,
        time_of("first_version").alias("valid_from_ms"),
        time_of("end_version").alias("valid_to_ms"),
        *value_cols,
        "n_versions",
    )


def detect_republications(
    history: History, snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Mark each version as ``new``, ``unchanged``, or a ``rollback`` to the version ``same_as``.

    A snapshot is fingerprinted by its row count and two sums of 64-bit record hashes. The sums ignore
    row order and file layout, count duplicates, and are aggregated map-side, so no records are shuffled.
    """
    serialized = snapshots.withColumn(
        "_text", F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)
    )
    digests = {
        f"digest{seed}": f"sum(cast(xxhash64({seed}, _text) AS decimal(28, 0)))"
        for seed in (1, 2)
    }
    fingerprint_window = (
        "OVER (PARTITION BY feed_id, n_rows, digest1, digest2 ORDER BY version)"
    )
    return aggregate_by_version(
        history, serialized, n_rows="count(*)", **digests
    ).selectExpr(
        *VERSION_KEY,
        "n_rows",
        f"lag(version) {fingerprint_window} AS same_as",
        f"""CASE WHEN lag(next_version) {fingerprint_window} = version THEN 'unchanged'
                 WHEN lag(version) {fingerprint_window} IS NOT NULL THEN 'rollback'
                 ELSE 'new' END AS status""",
    )


def detect_regressions(
    history: History, snapshots: DataFrame, key: str, updated_at: str
) -> DataFrame:
    """Measure how far each publication lags behind earlier ones, by file modification time and stale key count.

    Arrival order determines what is served, so a delayed export can replace fresher data.
    ``n_regressed`` counts the keys that had a later ``updated_at`` in an earlier version.
    """
    preceding_frame = (
        "ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    latest_updates = (
        snapshots.filter(f"{key} IS NOT NULL")
        .groupBy(*VERSION_KEY, key)
        .agg(F.expr(f"max({updated_at}) AS edited"))
    )
    flagged = latest_updates.withColumn(
        "regressed",
        F.expr(
            f"edited < max(edited) OVER (PARTITION BY feed_id, {key} {preceding_frame})"
        ),
    )
    published = aggregate_by_version(
        history, flagged, n_regressed="count_if(regressed)"
    ).filter("n_entries > 0")
    return published.selectExpr(
        *VERSION_KEY,
        "newest_mtime_ms",
        f"greatest(0, max(newest_mtime_ms) OVER (PARTITION BY feed_id {preceding_frame}) - newest_mtime_ms) AS behind_ms",
        "n_regressed",
    )
