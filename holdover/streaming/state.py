"""State that streaming jobs persist across batches: cached lookup tables and per-tick totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdover.frames import as_schema
from holdover.functions.clock import tick_of
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import estimate_num_partitions
from holdover.storage.table import Part, StoredTable
from holdover.streaming.batches import Batch

SPARE_PREPARED_PARTS = 8
TICKS_PER_PERIOD = 32
# Each total takes a few bytes in Parquet, but hundreds in the hash tables used for windowed aggregation.
TOTALS_BYTES_PER_TASK = 1 << 20

Versions = Sequence[tuple[int, int]]


class PreparedVersions:
    """A cache of lookup tables that are computed once per snapshot and reused by later batches.

    A version is recomputed only if more of its files have been recorded since it was cached, or
    if a late-arriving fact needs it after it has been evicted.
    """

    def __init__(
        self, table: StoredTable, prepare_fn: Callable[[History, Versions], DataFrame]
    ):
        self._table = table
        self._prepare = prepare_fn

    def between(self, history: History, first_ms: int, last_ms: int) -> DataFrame:
        """Return the prepared rows of all versions active between ``first_ms`` and ``last_ms``."""
        start_tick = F.least(tick_of(str(first_ms)), "last_tick")
        end_tick = tick_of(str(last_ms))
        active_df = history.versions.filter(
            (F.col("until_tick") >= start_tick) & (F.col("version") <= end_tick)
        )
        active_df = active_df.select(*VERSION_KEY)
        files = history.join_per_version(
            history.manifest.select(*VERSION_KEY, "length"), active_df, "left_semi"
        )
        by_version = files.unionByName(active_df, allowMissingColumns=True).groupBy(
            *VERSION_KEY
        )
        required = {
            row[:2]: row[2:]
            for row in by_version.agg(F.count("length"), F.sum("length")).collect()
        }

        def get_cached_stats(part: Part) -> dict[tuple, tuple]:
            file_stats = {
                tuple(version[:2]): tuple(version[2:]) for version in part["versions"]
            }
            return {
                version: file_stats[version]
                for version in file_stats.keys() & required.keys()
            }

        def is_stale(part: Part) -> bool:
            return not get_cached_stats(part).items() <= required.items()

        parts = self._table.parts
        missing = sorted(
            set(required).difference(
                *(get_cached_stats(part) for part in parts if not is_stale(part))
            )
        )
        if missing or not parts:
            parts_to_evict = [part for part in parts if not get_cached_stats(part)][
                :-SPARE_PREPARED_PARTS
            ]
            self._table.commit(
                self._prepare(history, missing),
                drop=lambda part: is_stale(part) or part in parts_to_evict,
                tags={
                    "versions": [(*version, *required[version]) for version in missing]
                },
            )
            self._table.vacuum()
        stored_df = self._table.read(lambda part: bool(get_cached_stats(part)))
        return (
            history.join_per_version(stored_df, active_df, "left_semi")
            if parts
            else stored_df
        )


class UpsertedTotals:
    """A table of sums with one row per feed, tick and key, for low-cardinality keys such as categories.

    The table is partitioned into periods of ticks, and each batch rewrites only the affected periods.
    ``schema`` lists ``feed_id``, ``tick``, the additional grouping ``keys`` and the columns to sum.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._schema = as_schema(f"{schema}, period long")
        self._keys = [*keys, "period"]
        self._table = StoredTable(spark, path, ["period"], self._schema)

    def add(self, batch: Batch, df: DataFrame) -> None:
        with_period = df.withColumn("period", F.expr(f"tick div {TICKS_PER_PERIOD}"))
        increments = _sum_by_keys(with_period, self._schema, self._keys)
        if batch.is_in(self._table) or not self._table.parts:
            batch.commit(self._table, increments)
            return
        increments.persist()
        try:
            affected_periods = {
                row.period for row in increments.select("period").distinct().collect()
            }

            def is_affected(part: Part) -> bool:
                return part["period"] in affected_periods

            merged_df = _sum_by_keys(
                self._table.read(is_affected).unionByName(increments),
                self._schema,
                self._keys,
            )
            batch.commit(self._table, merged_df, drop=is_affected)
        finally:
            increments.unpersist()

    def read(self) -> DataFrame:
        return self._table.read().drop("period")


class AppendedTotals:
    """Like :class:`UpsertedTotals`, but for high-cardinality keys, where per-batch rewrites would dominate runtime.

    Each batch appends its partial sums, which are merged on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._schema = as_schema(schema)
        self._keys = keys
        self._table = StoredTable(spark, path, schema=self._schema)

    def add(self, batch: Batch, df: DataFrame) -> None:
        batch.commit(self._table, _sum_by_keys(df, self._schema, self._keys))

    def read(self) -> DataFrame:
        """Return the totals, partitioned by feed and first key so that windows over ticks need no extra shuffle.

        The partition count scales with the table size to keep the data per task bounded.
        """
        df = self._table.read()
        partitioned_df = df.repartition(
            estimate_num_partitions(df, TOTALS_BYTES_PER_TASK), "feed_id", self._keys[0]
        )
        return _sum_by_keys(partitioned_df, self._schema, self._keys)


def _sum_by_keys(df: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    keys = ["feed_id", "tick", *keys]
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in schema
        if field.name not in keys
    )
    return df.groupBy(*keys).agg(*sum_exprs)
