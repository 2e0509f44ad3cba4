"""The polling schedule of a watched directory, and the tick clock derived from it."""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from holdover.functions.clock import parse_duration_ms
from holdover.operators.admission import DEFAULT_REMEMBER_S


def wall_clock_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class Clock:
    """A watcher's tick timing and admission thresholds, fixed on its first run."""

    zero_ms: int
    slide_ms: int
    cutoff_ms: int
    horizon_ticks: int

    def time_of(self, tick: int) -> int:
        return self.zero_ms + tick * self.slide_ms

    def ticks_elapsed(self, time_ms: int) -> int:
        return max(0, (time_ms - self.zero_ms) // self.slide_ms)

    def tick_of(self, time_ms: int) -> int:
        """Return the first tick at or after ``time_ms``."""
        return self.ticks_elapsed(time_ms - 1) + 1

    def columns(self, last_tick: int) -> dict[str, Column]:
        """Return the clock values as literal columns for the admission rules."""
        values = {
            "zero_ms": self.zero_ms,
            "slide_ms": self.slide_ms,
            "cutoff_ms": self.cutoff_ms,
            "horizon_ms": self.horizon_ticks * self.slide_ms,
            "last_tick": last_tick,
        }
        return {name: F.expr(f"{value}L") for name, value in values.items()}


@dataclass(frozen=True)
class Schedule:
    """Polling and retention settings for a watched directory.

    ``slide_ms`` is the tick interval. An entry is dropped if it arrives at least ``remember_s``
    (rounded up to whole ticks) after its modification time. ``new_files_only`` also drops entries
    modified at or before ``start_ms``, which defaults to the watcher's creation time. Ticks are
    counted from ``zero_ms``, which defaults to the start time rounded down to a multiple of ``slide_ms``.
    ``window_ticks`` keeps ticks readable beyond the remember duration.
    """

    slide_ms: int
    remember_s: int = DEFAULT_REMEMBER_S
    new_files_only: bool = True
    window_ticks: int = 0
    start_ms: int | None = None
    zero_ms: int | None = None

    def __post_init__(self):
        if self.slide_ms <= 0 or self.remember_s <= 0:
            raise ValueError("slide_ms and remember_s must be positive")

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "Schedule":
        """The schedule in ``spark.holdover.*`` settings.

        Without a remember duration of its own it takes the one that Spark's streams share.
        """
        fallback_duration = settings.get(
            "spark.streaming.minRememberDuration", f"{DEFAULT_REMEMBER_S}s"
        )
        new_files_only = settings.get("spark.holdover.newFilesOnly", "true").lower()
        if new_files_only not in ("true", "false"):
            raise ValueError("spark.holdover.newFilesOnly must be true or false")
        start_ms = settings.get("spark.holdover.startMs")
        zero_ms = settings.get("spark.holdover.zeroMs")
        return cls(
            slide_ms=parse_duration_ms(settings["spark.holdover.interval"]),
            remember_s=parse_duration_ms(
                settings.get("spark.holdover.minRememberDuration", fallback_duration)
            )
            // 1000,
            new_files_only=new_files_only == "true",
            window_ticks=int(settings.get("spark.holdover.windowTicks", "0")),
            start_ms=None if start_ms is None else int(start_ms),
            zero_ms=None if zero_ms is None else int(zero_ms),
        )

    @classmethod
    def of_feed(cls, feed: Row) -> "Schedule":
        """Build a schedule from a row of the ``feeds`` table."""
        return cls(
            slide_ms=feed.slide_ms,
            remember_s=feed.min_remember_s
            or feed.shared_remember_s
            or DEFAULT_REMEMBER_S,
            new_files_only=feed.new_files_only is not False,
            start_ms=feed.start_ms,
            zero_ms=feed.zero_ms,
        )

    def clock(self, now_ms: int) -> Clock:
        """Build the clock for a watcher created at ``now_ms``."""
        start_ms = now_ms if self.start_ms is None else self.start_ms
        return Clock(
            zero_ms=(
                start_ms - start_ms % self.slide_ms
                if self.zero_ms is None
                else self.zero_ms
            ),
            slide_ms=self.slide_ms,
            cutoff_ms=start_ms if self.new_files_only else 0,
            horizon_ticks=(1000 * self.remember_s - 1) // self.slide_ms + 1,
        )
