"""Skew-resistant joins between two tables that can both grow large.

A side is broadcast only if its source data is small. Otherwise, hot keys are detected by
sampling and their rows are salted. Sampling only affects how rows are partitioned, never the
join result.
"""

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_SETTINGS_BYTES = 8 << 20
MIN_SKEW_SAMPLE_BYTES = 1 << 20
SKEW_SAMPLE_BYTES_PER_SLOT = 4 << 10
MIN_SKEW_SAMPLE_FRACTION = 1e-5
MIN_SAMPLE_OCCURRENCES = 8
MAX_GAPS = 16


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of ``df``. The result is very large if Spark has no estimate."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in inputs.values())


def fits_broadcast(df: DataFrame, growth: float = 1) -> bool:
    """Whether the inputs of ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate multiplies the sizes of joined tables, and so rules out anything that
    comes from a join. This one is for rows that are at most ``growth`` times their inputs.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) * growth <= threshold


def broadcast_settings(settings: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a settings table if its inputs are within ``MAX_SETTINGS_BYTES``.

    Pass ``like`` to check that table's size instead, when the settings are its rows plus a few columns.
    """
    size_bytes = estimate_input_bytes(settings if like is None else like)
    return F.broadcast(settings) if size_bytes <= MAX_SETTINGS_BYTES else settings


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Return the session's shuffle partition count, raised if needed to cap the input bytes per task."""
    return max(
        _get_shuffle_partitions(df),
        math.ceil(estimate_input_bytes(df) / bytes_per_task),
    )


def build_range_pruning_filter(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a compact predicate covering all the inclusive ranges, for Parquet row group pruning.

    Only the widest gaps between ranges are excluded, so a join is still needed for exact results.
    """
    if not ranges:
        return "false"
    lows = sorted(low for low, _ in ranges)
    highs = sorted(high for _, high in ranges)
    gaps = [
        (low - high, high, low)
        for high, low in zip(highs, lows[1:], strict=False)
        if low - high > 1
    ]
    gap_filters = [
        f"({column} <= {high}L OR {column} >= {low}L)"
        for _, high, low in heapq.nlargest(MAX_GAPS, gaps)
    ]
    return " AND ".join(
        [f"{column} >= {lows[0]}L", f"{column} <= {highs[-1]}L", *gap_filters]
    )


def duplicate_row_salt_expr(row_id: str) -> str:
    """Return the expressions to salt by when duplicate rows are kept and may themselves cause skew.

    A retried task reads the same partition, so its rows get the same salts.
    """
    return f"{row_id}, spark_partition_id()"


def find_hot_keys(census: DataFrame) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key that fills more than half a shuffle partition.

    All columns of ``census`` form the key. The number of hot keys is at most twice the number of
    shuffle partitions.
    """
    n_slots = 2 * _get_shuffle_partitions(census)
    sample_bytes = max(MIN_SKEW_SAMPLE_BYTES, n_slots * SKEW_SAMPLE_BYTES_PER_SLOT)
    fraction = min(
        1.0,
        max(
            MIN_SKEW_SAMPLE_FRACTION,
            sample_bytes / max(1, estimate_input_bytes(census)),
        ),
    )
    hashes = census.sample(fraction, seed=0).select(
        F.xxhash64(*census.columns).alias("key_hash")
    )
    counts = dict(
        hashes.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(n_slots + 1)
        .collect()
    )
    total = counts.pop(None, 0)
    return [
        (key_hash, math.ceil(n_slots * count / total))
        for key_hash, count in counts.items()
        if n_slots * count > total and count >= MIN_SAMPLE_OCCURRENCES
    ]


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    condition: str | None = None,
    census: DataFrame | None = None,
    growth: float = 1,
    distinct: bool = False,
) -> DataFrame:
    """Join potentially skewed facts to a lookup table with few rows per key.

    ``spread_by`` lists the fact columns to salt by. They should vary within a key, as an id does.
    ``condition`` is an additional SQL join predicate over both sides. ``census`` is sampled for
    skew when the facts are expensive to compute twice; it holds a subset of the join key columns
    with the same hot values as the facts. See :func:`fits_broadcast` for ``growth``. With
    ``distinct``, facts are deduplicated within the shuffle that the join already requires.
    """
    if fits_broadcast(table, growth):
        return _join(
            facts.distinct() if distinct else facts,
            F.broadcast(table),
            on,
            how,
            condition,
        )
    # A shuffle hash join avoids sorting the facts, but each partition of the table must fit in memory.
    join_hint = (
        "shuffle_hash"
        if fits_broadcast(table, growth / _get_shuffle_partitions(table))
        else "merge"
    )
    census = facts.select(*on) if census is None else census
    # Duplicates get the same salt, so deduplicate heavily repeated facts before shuffling by key.
    if distinct and find_hot_keys(facts.selectExpr(f"struct({spread_by}) AS fact")):
        facts, distinct = facts.distinct(), False
    salt_col, n_salts_col = (
        _unique_column_name(name, facts, table) for name in ("_salt", "_n_salts")
    )
    facts, table = _salt(facts, table, census, spread_by, salt_col, n_salts_col)
    if distinct:
        facts = _distinct_by_keys(facts, [*on, salt_col])
    return _join(
        facts, table.drop(n_salts_col).hint(join_hint), [*on, salt_col], how, condition
    ).drop(salt_col)


def join_all_matches(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    spread_table_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Left-join facts to all matching rows of a table that may also be skewed.

    ``spread_table_by`` lists the table columns to salt by. They must vary within a key and be non-null.
    """
    if fits_broadcast(table):
        return _join(facts, F.broadcast(table), on, "left", None)
    census = facts.select(*on) if census is None else census
    table = table.dropna(subset=list(on))
    table, facts = _salt(
        table,
        facts,
        table.select(*on),
        ", ".join(spread_table_by),
        "_slice",
        "_n_slices",
    )
    joined = lookup(facts, table, [*on, "_slice"], spread_by=spread_by, census=census)
    # A salted key matches in at least one slice, so drop the unmatched rows from its other slices.
    return joined.filter(f"_n_slices = 1 OR {spread_table_by[0]} IS NOT NULL").drop(
        "_slice", "_n_slices"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _distinct_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, partitioning and sorting by ``keys`` so a join on them reuses the shuffle and sort.

    ``distinct()`` would also hold each partition in two hash tables.
    """
    window = Window.partitionBy(
        *keys, *(f"`{name}`" for name in df.drop(*keys).columns)
    ).orderBy(*keys)
    rank_col = _unique_column_name("_copy", df)
    return (
        df.repartition(*keys)
        .withColumn(rank_col, F.row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def _salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    census: DataFrame,
    spread_by: str,
    salt_col: str,
    n_salts_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate the matching rows of ``other_df`` once per salt.

    The salt remains a join key even without hot keys. This gives each side a dedicated shuffle,
    which adaptive query execution needs to split any skewed partitions that the sample missed.
    """
    values_sql = ", ".join(
        f"({value:d}L, {count:d})" for value, count in find_hot_keys(census)
    )
    # Equal numbers of different types hash differently, so cast both sides to the types in ``census``.
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in census.schema)
    )
    hash_col = _unique_column_name("_key_hash", skewed_df, other_df)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if not values_sql:
            return df.withColumn(n_salts_col, F.lit(1))
        hot_keys = df.sparkSession.sql(
            f"VALUES {values_sql} AS hot({hash_col}, {n_salts_col})"
        )
        joined = (
            df.withColumn(hash_col, key_hash)
            .join(F.broadcast(hot_keys), hash_col, "left")
            .drop(hash_col)
        )
        return joined.withColumn(n_salts_col, F.coalesce(n_salts_col, F.lit(1)))

    row_salt = F.expr(f"int(pmod(xxhash64({spread_by}), {n_salts_col}))")
    all_salts = F.expr(f"explode(sequence(0, {n_salts_col} - 1))")
    return (
        with_salt_count(skewed_df).withColumn(salt_col, row_salt).drop(n_salts_col),
        with_salt_count(other_df).withColumn(salt_col, all_salts),
    )


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    condition: str | None,
) -> DataFrame:
    key_aliases = {
        key: _unique_column_name(f"_table_{key}", facts, table) for key in on
    }
    predicates = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(f"({condition})")
    joined = facts.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*key_aliases.values())
