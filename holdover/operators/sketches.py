"""Approximate aggregations using small mergeable sketches, built map-side before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.history import VERSION_KEY

# The relative rank error is at most about 1 / 2,000.
QUANTILE_ACCURACY = 2_000

# Base-2 logarithms of the sketch sizes. The standard error is 0.7% for counts and 0.006 for overlaps.
DISTINCT_COUNT_BITS = 14
OVERLAP_BITS = 13


def approx_quantiles(
    df: DataFrame, group_by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one column per named approximate quantile, plus exact ``n_values`` and ``max_value``, per group.

    Each quantile is a value that occurs in the group. Nulls are ignored.
    """
    summaries = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*group_by)
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(f"max({value}) AS max_value"),
            F.percentile_approx(
                value, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    return summaries.selectExpr(
        *group_by,
        "n_values",
        "max_value",
        *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def approx_distinct_per_version(facts: DataFrame, column: str) -> DataFrame:
    """Return exact ``n_rows`` and HyperLogLog estimates of ``n_distinct`` and ``n_distinct_so_far`` per version."""
    sketches = facts.groupBy(*VERSION_KEY).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"hll_sketch_agg({column}, {DISTINCT_COUNT_BITS}) AS sketch"),
    )
    return sketches.selectExpr(
        *VERSION_KEY,
        "n_rows",
        "hll_sketch_estimate(sketch) AS n_distinct",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY feed_id ORDER BY version)) AS n_distinct_so_far",
    )


def version_overlap(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the Jaccard similarity (``overlap``) of each version with every earlier one in its feed.

    Versions are compared on their distinct combinations of ``columns``, excluding any with nulls.
    Records are scanned once into a theta sketch per version and only the sketches are joined, so
    the comparison cost depends on the number of versions rather than their size.
    """
    row_hash = f"xxhash64({', '.join(columns)})"
    sketches = (
        snapshots.dropna(subset=list(columns))
        .groupBy(*VERSION_KEY)
        .agg(F.expr(f"theta_sketch_agg({row_hash}, {OVERLAP_BITS}) AS sketch"))
        .withColumn(
            "place", F.expr("row_number() OVER (PARTITION BY feed_id ORDER BY version)")
        )
    )
    earlier = sketches.selectExpr(
        "feed_id", "place", "version AS version_a", "sketch AS a"
    )
    later = sketches.filter("place > 1").selectExpr(
        "feed_id",
        "explode(sequence(1, place - 1)) AS place",
        "version AS version_b",
        "sketch AS b",
    )
    # All three estimates use the same sample of hashes, so identical contents give exactly 1.
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    symmetric_diff_size = "theta_sketch_estimate(theta_difference(a, b)) + theta_sketch_estimate(theta_difference(b, a))"
    return later.join(earlier, ["feed_id", "place"]).selectExpr(
        "feed_id",
        "version_a",
        "version_b",
        f"{intersection_size} / ({intersection_size} + {symmetric_diff_size}) AS overlap",
    )
