"""Idempotent tick handlers that turn at-least-once delivery into exactly-once output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.operators.joins import lookup
from holdover.storage.filesystem import FileSystem, escape_glob
from holdover.storage.publishing import Draft
from holdover.streaming.checkpoint import Tick


class _FolderSink:
    """Base sink for a partitioned Parquet table. Partitions are published atomically and never rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)

    def _write_once(self, partition: str, df: DataFrame) -> None:
        if not self._files.exists(f"{self._path}/{partition}"):
            Draft(df, self._path).publish(partition)

    def _read(
        self, partition_column: str, partitions: Sequence[str] = ("",)
    ) -> DataFrame:
        partition_paths = [
            escape_glob(f"{self._path}/{partition}") for partition in partitions
        ]
        df = self._spark.read.option("basePath", self._path).parquet(*partition_paths)
        return df.withColumn(partition_column, F.col(partition_column).cast("long"))


class TickSink(_FolderSink):
    """Writes each tick's rows, with their ``version``, to a ``tick=<number>`` partition."""

    def __call__(self, tick: Tick, df: DataFrame) -> None:
        self._write_once(
            f"tick={tick.tick}", df.selectExpr(f"{tick.version}L AS version", "*")
        )

    def read(self) -> DataFrame:
        return self._read("tick")


class DistinctTickSink(TickSink):
    """Like :class:`TickSink`, but deduplicates each tick's rows and counts occurrences in ``n_copies``."""

    def __call__(self, tick: Tick, df: DataFrame) -> None:
        super().__call__(
            tick, df.groupBy(*df.columns).agg(F.expr("count(*) AS n_copies"))
        )


class VersionSink(_FolderSink):
    """Writes each snapshot once to a ``version=<number>`` partition, so idle ticks write nothing."""

    def __call__(self, tick: Tick, df: DataFrame) -> None:
        self._write_once(f"version={tick.version}", df)

    def read(self) -> DataFrame:
        """Return each record once, with its ``version``."""
        return self._read("version")

    def between(self, start: int, end: int) -> DataFrame:
        """Like :meth:`read`, but scan only the partitions between two written versions, inclusive."""
        partitions = self._files.glob(self._path, "version=*")
        return self._read(
            "version",
            [
                name
                for name in partitions
                if start <= int(name.partition("=")[2]) <= end
            ],
        )

    def per_tick(self, timeline: DataFrame) -> DataFrame:
        """Return each record once per ``tick`` that delivered it in a watcher's timeline."""
        return self._beside(timeline.select("version", "tick"))

    def with_tick_counts(self, timeline: DataFrame) -> DataFrame:
        """Return each record once, with ``n_ticks`` counting the ticks in ``timeline`` that delivered it."""
        return self._beside(
            timeline.groupBy("version").agg(F.expr("count(*) AS n_ticks"))
        )

    def _beside(self, lookup_df: DataFrame) -> DataFrame:
        return lookup(
            self.read(),
            lookup_df,
            ["version"],
            "inner",
            spread_by="spark_partition_id()",
        )


class WindowCountSink(_FolderSink):
    """Writes the distinct rows of each ``WindowedWatcher`` window to an ``end_tick=<number>`` partition.

    Each row includes the number of ticks that emitted it (``n_ticks``), its total occurrences across
    those ticks (``n_copies``), and the ``first_version`` and ``last_version`` that contained it.
    """

    def __call__(self, tick: Tick, window_df: DataFrame) -> None:
        version_counts = window_df.groupBy(*window_df.columns).agg(
            F.expr("count(*) * n_ticks AS n_copies")
        )
        window_counts = version_counts.groupBy(
            *window_df.drop("version", "n_ticks").columns
        ).agg(
            F.expr("sum(n_ticks) AS n_ticks"),
            F.expr("sum(n_copies) AS n_copies"),
            F.expr("min(version) AS first_version"),
            F.expr("max(version) AS last_version"),
        )
        self._write_once(f"end_tick={tick.tick}", window_counts)

    def read(self) -> DataFrame:
        return self._read("end_tick")


class CountSink:
    """Records only the row count of each snapshot, to monitor a feed without copying its data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)
        self._counted: int | None = None

    def __call__(self, tick: Tick, df: DataFrame) -> None:
        if tick.version != self._counted:
            metrics = {"version": tick.version, "n_records": df.count()}
            self._files.write_json(f"{self._path}/{tick.version}.json", metrics)
            self._counted = tick.version

    def per_tick(self, timeline: DataFrame) -> DataFrame:
        """Join a watcher's timeline with the ``n_records`` delivered by each tick."""
        row_counts = self._spark.read.schema("version long, n_records long").json(
            escape_glob(self._path)
        )
        return timeline.join(row_counts, "version")
