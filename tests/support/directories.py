"""Watcher test harness using a real directory and a manual clock. Times are in seconds since ZERO_MS."""

import os
from pathlib import Path

from holdover import Schedule, Watcher

ZERO_MS = 1_700_000_000_000


def epoch_ms_at(seconds: float) -> int:
    return ZERO_MS + round(1000 * seconds)


def set_mtime(path: Path, time_ms: int) -> None:
    os.utime(path, ns=(time_ms * 1_000_000,) * 2)


class WatcherHarness:
    """Drive a watcher that ticks every 10 seconds and starts at ZERO_MS by default."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.directory = folder / "watched"
        self.checkpoint = folder / "checkpoint"
        self.directory.mkdir()
        self.ticks = []
        self.lines = {}
        self._last_read = None, []

    def put(self, name: str, mtime: float, content: str | bytes | None = None) -> None:
        """Create or overwrite a file. The content defaults to the file name."""
        content = f"{name}\n" if content is None else content
        (self.directory / name).parent.mkdir(parents=True, exist_ok=True)
        (self.directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        self.touch(name, mtime)

    def touch(self, name: str, mtime: float) -> None:
        set_mtime(self.directory / name, epoch_ms_at(mtime))

    def watcher(
        self,
        *record_format,
        remember_s=60,
        new_files_only=True,
        window_ticks=0,
        start=0,
        **options,
    ):
        schedule = Schedule(
            10_000,
            remember_s,
            new_files_only,
            window_ticks,
            epoch_ms_at(start),
            epoch_ms_at(start),
        )
        return Watcher(
            self.spark,
            str(self.directory),
            str(self.checkpoint),
            schedule,
            *record_format,
            **options,
        )

    def advance(self, watcher: Watcher, seconds: float) -> None:
        watcher.advance(self.receive, epoch_ms_at(seconds))

    def receive(self, tick, snapshot) -> None:
        if snapshot is not self._last_read[0]:
            self._last_read = snapshot, sorted(row[0] for row in snapshot.collect())
        self.ticks.append(tick)
        self.lines[tick.tick] = self._last_read[1]

    @property
    def versions(self) -> list[int]:
        return [tick.version for tick in self.ticks]
