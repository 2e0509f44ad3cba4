"""Key deduplication and duplicate detection for snapshots, as producers do not enforce unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.history import VERSION_KEY
from holdover.operators.joins import find_hot_keys, estimate_num_partitions

# A record takes a few bytes in Parquet, but hundreds when sorted and aggregated across versions.
RECORD_BYTES_PER_TASK = 2 << 20


def get_latest_per_key(
    snapshots: DataFrame,
    key: str,
    value_cols: Sequence[str] = (),
    *,
    versions_together: bool = False,
) -> DataFrame:
    """Return the record with the greatest (entry_id, line_no) for each version and non-null key.

    Uses an aggregate rather than a window so that partial aggregation reduces hot keys before
    the shuffle.

    With ``versions_together``, the result is partitioned by feed and key, so operations across a key's
    versions need no further shuffle. Records are repartitioned first, unless sampling finds hot keys.
    """
    keyed = snapshots.filter(f"{key} IS NOT NULL")
    if versions_together:
        n_partitions = estimate_num_partitions(keyed, RECORD_BYTES_PER_TASK)
        partition_cols = [key, "feed_id"]
        if find_hot_keys(keyed.select(*partition_cols)):
            return get_latest_per_key(keyed, key, value_cols).repartition(
                n_partitions, *partition_cols
            )
        keyed = keyed.repartition(n_partitions, *partition_cols)
    if not value_cols:
        return keyed.select(*VERSION_KEY, key).distinct()
    latest_record = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct(entry_id, line_no)) AS winner"
    )
    return (
        keyed.groupBy(key, *VERSION_KEY)
        .agg(latest_record)
        .select(*VERSION_KEY, key, "winner.*")
    )


def find_duplicate_keys(snapshots: DataFrame, key: str, value: str) -> DataFrame:
    """Find keys duplicated within a snapshot, flagged as ``conflicting`` if their ``value`` differs."""
    per_file = (
        snapshots.filter(f"{key} IS NOT NULL")
        .groupBy(*VERSION_KEY, key, "entry_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count({value}) AS n_filled"),
            F.expr(f"min({value}) AS low"),
            F.expr(f"max({value}) AS high"),
        )
    )
    per_key = per_file.groupBy(*VERSION_KEY, key).agg(
        F.expr("sum(n) AS n_records"),
        F.expr("count(*) AS n_files"),
        F.expr(f"min(low) AS min_{value}"),
        F.expr(f"max(high) AS max_{value}"),
        F.expr(
            "sum(n_filled) > 0 AND (sum(n_filled) < sum(n) OR min(low) < max(high)) AS conflicting"
        ),
    )
    return per_key.filter("n_records > 1")
