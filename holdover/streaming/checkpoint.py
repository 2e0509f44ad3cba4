"""Checkpoint state that lets a watcher resume after a restart. Stores metadata only, never records."""

import itertools
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.frames import as_schema, create_local_df
from holdover.schedule import Clock, Schedule, wall_clock_ms
from holdover.storage.filesystem import FileSystem, escape_glob

MANIFEST_SCHEMA = "version long, path string, is_dir boolean, mtime_ms long, length long, error string"
TIMELINE_SCHEMA = "tick long, tick_ms long, ran_ms long, listing_ok boolean, version long, n_admitted long, n_files long"
TICKS_PER_PAGE = 256


@dataclass(frozen=True)
class Tick:
    """The outcome of one tick.

    ``ran_ms`` is when the directory was listed, which is later than ``tick_ms`` after downtime.
    ``n_admitted`` is the number of new entries at this tick, and ``n_files`` is the number of files
    in the effective ``version``.
    """

    tick: int
    tick_ms: int
    ran_ms: int
    listing_ok: bool
    version: int
    n_admitted: int
    n_files: int

    @property
    def carried(self) -> bool:
        """Whether this tick carries forward the previous tick's snapshot."""
        return self.version != self.tick


@dataclass(frozen=True)
class Version:
    """A retained version. ``folder`` holds its manifest, or is None if no entries were admitted."""

    tick: int
    n_entries: int = 0
    n_files: int = 0
    folder: str | None = None


class WatchCheckpoint:
    """A watcher's checkpoint: a small state file, Parquet manifests and paginated JSON tick history.

    Each tick is committed twice: :meth:`record` persists its file set before delivery, and
    :meth:`finish` marks it as delivered. After a crash between the two, the tick is
    redelivered with the same files.
    """

    def __init__(
        self, spark: SparkSession, path: str, directory: str, schedule: Schedule
    ):
        self.path = path
        self.directory = directory
        self._spark = spark
        self._files = FileSystem(spark, path)
        state = self._files.read_json(f"{path}/state.json") or {}
        if state.get("directory", directory) != directory:
            raise ValueError(
                f"the checkpoint {path} belongs to {state['directory']}, not to {directory}"
            )
        self.clock = (
            Clock(**state["clock"]) if state else schedule.clock(wall_clock_ms())
        )
        self.retained_ticks = max(self.clock.horizon_ticks, schedule.window_ticks)
        self.versions = [Version(*version) for version in state.get("versions", [])]
        self.delivered: int = state.get("delivered", 0)
        self.fact_batch: int | None = state.get("fact_batch")
        self._ticks = [Tick(*tick) for tick in state.get("ticks", [])]
        if not state:
            self._save()

    @property
    def latest(self) -> Tick | None:
        """The most recently delivered tick."""
        return next((tick for tick in self._ticks if tick.tick == self.delivered), None)

    @property
    def undelivered(self) -> list[Tick]:
        return [tick for tick in self._ticks if tick.tick > self.delivered]

    def version_at(self, tick: int) -> int:
        """Return the version in effect at ``tick``, or 0 before the first tick."""
        if tick < 1:
            return 0
        version_ticks = [
            version.tick for version in self.versions if version.tick <= tick
        ]
        if not version_ticks or tick > self._ticks[-1].tick:
            raise LookupError(
                f"tick {tick} has not run yet or is no longer retained; see Schedule.window_ticks"
            )
        return version_ticks[-1]

    def record(
        self, ticks: range, versions: list[Version], ran_ms: int, listing_ok: bool
    ) -> None:
        """Commit the outcome of the next ticks, along with any versions they created."""
        new_versions = {1: Version(1)} | {version.tick: version for version in versions}
        for tick in ticks:
            if tick in new_versions:
                self.versions.append(new_versions[tick])
            current = self.versions[-1]
            tick_ms = self.clock.time_of(tick)
            n_admitted = current.n_entries if tick in new_versions else 0
            self._ticks.append(
                Tick(
                    tick,
                    tick_ms,
                    ran_ms,
                    listing_ok,
                    current.tick,
                    n_admitted,
                    current.n_files,
                )
            )
        self._save()

    def finish(self, tick: Tick) -> list[Version]:
        """Mark all ticks through ``tick`` as delivered, and return the versions that expire as a result."""
        oldest_retained = tick.tick - self.retained_ticks + 1
        expired = [
            old
            for old, new in itertools.pairwise(self.versions)
            if new.tick <= oldest_retained
        ]
        self.versions = self.versions[len(expired) :]
        self.delivered = tick.tick
        while tick.tick - self._ticks[0].tick >= TICKS_PER_PAGE:
            page, self._ticks = (
                self._ticks[:TICKS_PER_PAGE],
                self._ticks[TICKS_PER_PAGE:],
            )
            self._files.write_json(
                f"{self.path}/timeline/{page[0].tick}.json",
                [asdict(old) for old in page],
            )
        self._save()
        for folder in (
            {old.folder for old in expired}
            - {retained.folder for retained in self.versions}
            - {None}
        ):
            self._files.discard(self._location(folder))
        return expired

    def pair_with(self, fact_batch: int) -> None:
        """Persist the id of the fact batch associated with the last delivered tick."""
        self.fact_batch = fact_batch
        self._save()

    def new_manifest(self) -> str:
        """Return the name of an unused manifest folder."""
        return self._files.new_folder(f"{self.path}/manifests").rpartition("/")[2]

    def add_to_manifest(self, folder: str, entries: DataFrame) -> None:
        entries.to(as_schema(MANIFEST_SCHEMA)).write.mode("append").parquet(
            self._location(folder)
        )

    def read_manifests(self, *folders: str | None) -> DataFrame:
        locations = [
            escape_glob(self._location(folder)) for folder in set(folders) - {None}
        ]
        if not locations:
            return create_local_df(self._spark, [], MANIFEST_SCHEMA)
        return self._spark.read.schema(MANIFEST_SCHEMA).parquet(*locations)

    def manifest(self) -> DataFrame:
        """Return the entries and files of all retained versions."""
        manifest_df = self.read_manifests(
            *(version.folder for version in self.versions)
        ).drop("error")
        return (
            manifest_df.filter(f"version >= {self.versions[0].tick}")
            if self.versions
            else manifest_df
        )

    def files_of(self, version: int, directory: str) -> DataFrame:
        """Return a retained version's files under ``directory``, as input for a record format."""
        manifest_df = self.read_manifests(
            *(retained.folder for retained in self.versions if retained.tick == version)
        )
        return manifest_df.filter(f"version = {version} AND NOT is_dir").withColumn(
            "directory", F.lit(directory)
        )

    def timeline(self) -> DataFrame:
        """Return one row per delivered tick, with the fields of :class:`Tick`."""
        delivered = [
            astuple(tick) for tick in self._ticks if tick.tick <= self.delivered
        ]
        recent_df = create_local_df(self._spark, delivered, TIMELINE_SCHEMA)
        if not self._ticks or self._ticks[0].tick == 1:
            return recent_df
        archived_df = self._spark.read.schema(TIMELINE_SCHEMA).json(
            escape_glob(f"{self.path}/timeline")
        )
        return archived_df.filter(f"tick < {self._ticks[0].tick}").unionByName(
            recent_df
        )

    def _save(self) -> None:
        state = {
            "directory": self.directory,
            "clock": asdict(self.clock),
            "delivered": self.delivered,
            "fact_batch": self.fact_batch,
            "versions": [astuple(version) for version in self.versions],
            "ticks": [astuple(tick) for tick in self._ticks],
        }
        self._files.write_json(f"{self.path}/state.json", state)

    def _location(self, folder: str) -> str:
        return f"{self.path}/manifests/{folder}"
