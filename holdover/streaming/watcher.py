"""Watchers for directories where the latest group of files is a full snapshot of the dataset."""

import itertools
import logging
import threading
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdover.frames import explode_longs
from holdover.functions.paths import PathFilter, any_name
from holdover.operators.windows import TickWindows
from holdover.schedule import Schedule, wall_clock_ms
from holdover.settings import WatchSettings
from holdover.sources.formats import RecordFormat, TextLines
from holdover.sources.listing import Lister, get_lister
from holdover.storage.filesystem import FileSystem
from holdover.streaming.batches import start_foreach_batch
from holdover.streaming.checkpoint import Tick, WatchCheckpoint
from holdover.streaming.discovery import Discovery, ListingError

log = logging.getLogger(__name__)

TickHandler = Callable[[Tick, DataFrame], None]
FactHandler = Callable[[DataFrame, int, DataFrame], None]

MAX_TICKS_PER_LISTING = 1024


class Watcher:
    """Calls a handler with the current snapshot of a directory on every tick.

    Entries admitted on a tick replace the snapshot; a tick with no new entries re-emits it. The
    snapshot is empty until the first admission. Producers should move in completed files or a whole
    folder, and not modify them while they are in use. Hidden entries are always skipped because
    Spark cannot read them; ``accept`` applies an additional path filter.

    Spark's built-in file source cannot do this: it is append-only and emits nothing when idle. Here,
    listing, admission and reading run as Spark jobs, and a streaming query acts only as the timer.

    Ticks are delivered in order and at least once. A watcher restored from an existing
    ``checkpoint`` keeps the original clock, serves the same snapshot again and catches up.
    ``storage_level`` controls how retained snapshots are cached; None rereads them on every use.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        checkpoint: str,
        schedule: Schedule,
        record_format: RecordFormat | None = None,
        *,
        accept: PathFilter = any_name,
        storage_level: StorageLevel | None = StorageLevel.MEMORY_AND_DISK_DESER,
        lister: Lister | None = None,
    ):
        self.directory = FileSystem(spark, directory).qualified(directory)
        self._spark = spark
        self._format = record_format or TextLines()
        self._storage_level = storage_level
        self._state = WatchCheckpoint(spark, checkpoint, self.directory, schedule)
        # Resolve mounts so that tasks can list and read the path directly. A custom lister gets the unresolved path.
        self._location = (
            self.directory
            if lister
            else FileSystem(spark, directory).behind_mounts(self.directory)
        )
        self._discovery = Discovery(
            spark,
            self._state,
            self._location,
            lister or get_lister(self._location),
            accept,
        )
        self._snapshots: dict[int, DataFrame] = {}
        self._timer: StreamingQuery | None = None
        self._ticking = threading.Lock()
        self.clock = self._state.clock

    @classmethod
    def from_settings(
        cls, spark: SparkSession, overrides: Mapping[str, str] | None = None, **options
    ) -> Self:
        """The watcher that the ``spark.holdover.*`` settings describe; see :class:`WatchSettings`.

        They come from the session, unless ``overrides`` has them, as it must when one application
        watches several directories. ``options`` are arguments of the constructor, and go first.
        """
        settings = WatchSettings({**spark.conf.getAll, **(overrides or {})})
        directory = FileSystem(spark, settings["directory"]).qualified(
            settings["directory"]
        )
        client = settings.get("lister", "hadoop")
        default_options = {
            "record_format": settings.record_format(),
            "accept": settings.path_filter(),
            "lister": None if client == "hadoop" else get_lister(directory, client),
        }
        return cls(
            spark,
            directory,
            settings["checkpoint"],
            settings.schedule(),
            **default_options | options,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def close(self) -> None:
        """Wait for any running tick to finish, stop the timer and unpersist the cached snapshots."""
        with self._ticking:
            timer, self._timer = self._timer, None
        if timer is not None:
            timer.stop()
        for version in list(self._snapshots):
            self._free(version)

    def start(
        self, handler: TickHandler, clock_stream: DataFrame | None = None
    ) -> StreamingQuery:
        """Start a streaming query that calls :meth:`advance` once per wall-clock tick.

        ``clock_stream`` replaces the wall clock with a stream that has a ``now_ms`` column, such as
        the progress markers of an upstream job.
        """

        def on_trigger(batch_df: DataFrame, batch_id: int) -> None:
            now_ms = (
                wall_clock_ms()
                if clock_stream is None
                else batch_df.coalesce(1).selectExpr("max(now_ms)").first()[0]
            )
            with self._ticking:
                if self._timer is not None and now_ms is not None:
                    self.advance(handler, now_ms)

        timer_df, trigger = clock_stream, {}
        if clock_stream is None:
            timer_df = (
                self._spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            trigger = {"processingTime": f"{self.clock.slide_ms} milliseconds"}
        with self._ticking:
            self._timer = start_foreach_batch(
                timer_df, on_trigger, f"{self._state.path}/timer", **trigger
            )
            return self._timer

    def start_with_facts(
        self, facts: DataFrame, handler: FactHandler, **trigger
    ) -> StreamingQuery:
        """Start a fact stream that calls ``handler(batch_df, batch_id, snapshot)`` for each micro-batch.

        The fact stream drives the ticks instead of :meth:`start`. A batch that is replayed after a
        crash receives the same snapshot as on its first attempt.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._state.fact_batch != batch_id:
                self.advance()
                self._state.pair_with(batch_id)
            handler(batch_df, batch_id, self.snapshot())

        return start_foreach_batch(
            facts, process_batch, f"{self._state.path}/facts", **trigger
        )

    def advance(
        self,
        handler: TickHandler | None = None,
        now_ms: int | None = None,
        last_tick: int | None = None,
    ) -> None:
        """Run all ticks that are due. Missed ticks share one listing, but files are still assigned per tick.

        Call this from an external scheduler instead of using :meth:`start`, or pass ``now_ms`` to
        advance time manually. No tick after ``last_tick`` is started.
        """
        now_ms = wall_clock_ms() if now_ms is None else now_ms
        target_tick = self.clock.ticks_elapsed(now_ms)
        if last_tick is not None:
            target_tick = min(target_tick, last_tick)
        self._deliver(handler)
        while (last_delivered := self._state.delivered) < target_tick:
            self._decide(
                last_delivered + 1,
                min(target_tick, last_delivered + MAX_TICKS_PER_LISTING),
                now_ms,
            )
            self._deliver(handler)

    @property
    def latest(self) -> Tick | None:
        """The most recently delivered tick."""
        return self._state.latest

    def snapshot(self, tick: int | None = None) -> DataFrame:
        """Return the snapshot of a retained tick, by default the last one delivered."""
        return self._snapshot(
            self._state.version_at(self._state.delivered if tick is None else tick)
        )

    def window(self, n_ticks: int, end_tick: int | None = None) -> DataFrame:
        """Return the records of the ``n_ticks`` ticks ending at ``end_tick``, each with the ``tick`` that served it."""
        end_tick = self._state.delivered if end_tick is None else end_tick
        ticks = range(end_tick - n_ticks + 1, end_tick + 1)
        snapshots = [
            self._snapshot(version).withColumn("tick", explode_longs(version_ticks))
            for version, version_ticks in itertools.groupby(
                ticks, self._state.version_at
            )
        ]
        return reduce(DataFrame.unionByName, snapshots)

    def manifest(self) -> DataFrame:
        """Return the admitted entries of all retained versions, including the files in admitted folders."""
        return self._state.manifest()

    def timeline(self) -> DataFrame:
        """Return one row per delivered tick across all runs, with the fields of :class:`Tick`."""
        return self._state.timeline()

    def _decide(self, first_tick: int, last_tick: int, now_ms: int) -> None:
        """Discover and record new versions for a range of ticks. A listing failure affects only ``first_tick``."""
        started_ms, listing_ok = wall_clock_ms(), True
        try:
            versions, last_tick = self._discovery.new_versions(first_tick, last_tick)
        except ListingError as error:
            log.warning("tick %d keeps the previous snapshot: %s", first_tick, error)
            versions, last_tick, listing_ok = [], first_tick, False
        if wall_clock_ms() - started_ms > self.clock.slide_ms:
            log.warning(
                "listing %s took longer than a tick; clear old entries or tick less often",
                self.directory,
            )
        for version in versions:
            log.info(
                "%s: version %d has %d files",
                self.directory,
                version.tick,
                version.n_files,
            )
        self._state.record(
            range(first_tick, last_tick + 1), versions, now_ms, listing_ok
        )

    def _deliver(self, handler: TickHandler | None) -> None:
        pending_ticks = self._state.undelivered
        # Without a handler there is nothing to replay after a crash, so one commit covers all ticks.
        for tick in pending_ticks if handler is not None else pending_ticks[-1:]:
            if handler is not None:
                self._hand_over(handler, tick)
            for expired_version in self._state.finish(tick):
                self._free(expired_version.tick)

    def _hand_over(self, handler: TickHandler, tick: Tick) -> None:
        handler(tick, self._snapshot(tick.version))

    def _snapshot(self, version: int) -> DataFrame:
        if version not in self._snapshots:
            df = self._format.read(self._state.files_of(version, self._location))
            self._snapshots[version] = (
                df if self._storage_level is None else df.persist(self._storage_level)
            )
        return self._snapshots[version]

    def _free(self, version: int) -> None:
        snapshot = self._snapshots.pop(version, None)
        if snapshot is not None and snapshot.is_cached:
            snapshot.unpersist()


class WindowedWatcher(Watcher):
    """A watcher that passes each sliding window to its handler as soon as the window's last tick has run.

    A window contains the records of each version active in it once, with the ``version`` and the number
    of window ticks it was active for (``n_ticks``). Superseded versions stay readable, even across restarts,
    until they fall outside both the window and the remember duration. Admission is not affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        checkpoint: str,
        schedule: Schedule,
        record_format: RecordFormat | None = None,
        *,
        windows: TickWindows,
        **options,
    ):
        schedule = replace(
            schedule, window_ticks=max(schedule.window_ticks, windows.length)
        )
        super().__init__(
            spark, directory, checkpoint, schedule, record_format, **options
        )
        self._windows = windows

    def _hand_over(self, handler: TickHandler, tick: Tick) -> None:
        if tick.tick % self._windows.step == 0:
            ticks = range(max(1, tick.tick - self._windows.length + 1), tick.tick + 1)
            snapshots = [
                self._snapshot(version).selectExpr(
                    "*", f"{version}L AS version", f"{n_ticks}L AS n_ticks"
                )
                for version, n_ticks in Counter(
                    map(self._state.version_at, ticks)
                ).items()
            ]
            handler(tick, reduce(DataFrame.unionByName, snapshots))
