"""Join a fact stream to a directory that is watched while the stream runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdover.frames import as_schema
from holdover.functions.clock import tick_of
from holdover.operators.joins import duplicate_row_salt_expr, lookup
from holdover.schedule import wall_clock_ms
from holdover.streaming.batches import Batch, ClockedJob
from holdover.streaming.checkpoint import Tick
from holdover.streaming.sinks import VersionSink
from holdover.streaming.watcher import Watcher


class WatchedLookup(ClockedJob):
    """Appends each fact to a table with its ``tick``, the effective ``version`` and the matching lookup values.

    The job advances the watcher itself, using ``now_ms`` as its clock. ``prepare`` turns a snapshot into
    a lookup table with few rows per join key ``on``. That table is stored once per version, so even very
    late facts get a point-in-time join. Early facts are buffered until their tick has run.
    Every input row is written exactly once, even after a crash.
    """

    follows_clocks = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watcher: Watcher,
        fact_schema: StructType | str,
        on: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda snapshot_df: snapshot_df,
        *,
        time_column: str = "arrived_ms",
        now_ms: Callable[[], int] = wall_clock_ms,
    ):
        super().__init__(spark, folder, as_schema(fact_schema))
        self.time_column = time_column
        self._watcher = watcher
        self._on = list(on)
        self._prepare = prepare
        self._now_ms = now_ms
        self._prepared = VersionSink(spark, f"{folder}/prepared")
        self._output = self.table("joined")

    def read_clocks(self) -> int:
        """Run any due ticks and return the latest tick number."""
        self._watcher.advance(self._store_version, self._now_ms())
        return 0 if self._watcher.latest is None else self._watcher.latest.tick

    def mark_due(self, df: DataFrame, clocks: int) -> DataFrame:
        return (
            self._with_tick(df)
            .withColumn("is_due", F.col("tick") <= clocks)
            .drop("tick")
        )

    def process(self, batch: Batch) -> None:
        # Write the first batch after tick 1 even if it is empty, to initialize the output schema.
        if batch.first_ms is None and (batch.clocks == 0 or self._output.exists):
            return
        clock = self._watcher.clock
        tick_bounds = (
            1 if time_ms is None else clock.tick_of(time_ms)
            for time_ms in (batch.first_ms, batch.last_ms)
        )
        timeline_df = (
            self._watcher.timeline()
            .filter(F.col("tick").between(*tick_bounds))
            .select("tick", "version")
        )
        min_version, max_version = timeline_df.select(
            F.min("version"), F.max("version")
        ).first()
        lookup_df = self._prepared.between(min_version, max_version)
        salt = duplicate_row_salt_expr(self.time_column)
        keys_df = batch.rows.select(*self._on)
        facts_df = lookup(
            self._with_tick(batch.rows), timeline_df, ["tick"], "inner", spread_by=salt
        )
        batch.commit(
            self._output,
            lookup(
                facts_df,
                lookup_df,
                ["version", *self._on],
                spread_by=salt,
                census=keys_df,
            ),
        )

    def result(self) -> DataFrame:
        """Return the joined facts. The table exists once the first tick has run."""
        return self._output.read()

    def _store_version(self, tick: Tick, snapshot_df: DataFrame) -> None:
        if not tick.carried:
            self._prepared(tick, self._prepare(snapshot_df))

    def _with_tick(self, df: DataFrame) -> DataFrame:
        with_clock_df = df.withColumns(self._watcher.clock.columns(last_tick=0))
        return with_clock_df.select(
            *df.columns, tick_of(self.time_column).alias("tick")
        )
