"""Tick arithmetic on a feed's clock.

Tick ``k`` occurs at ``zero_ms + k * slide_ms``, the inclusive end of its interval. The column
functions take a SQL expression and expect ``zero_ms`` and ``slide_ms`` in the same row.
They use integer arithmetic because ``window()`` intervals are end-exclusive.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds per unit, for the suffixes that Spark accepts in duration settings.
MS_PER_UNIT = {
    "ms": 1,
    "s": 1_000,
    "m": 60_000,
    "min": 60_000,
    "h": 3_600_000,
    "d": 86_400_000,
}


def tick_of(time_ms: str) -> Column:
    """Return the first tick at or after a timestamp. Timestamps at or before ``zero_ms`` map to tick 1."""
    return F.expr(
        f"if(({time_ms}) <= zero_ms, 1L, (({time_ms}) - zero_ms - 1) div slide_ms + 1)"
    )


def ticks_elapsed(time_ms: str) -> Column:
    """Return the last tick at or before a timestamp, or 0 if the timestamp precedes tick 1."""
    return F.expr(
        f"if(({time_ms}) <= zero_ms, 0L, (({time_ms}) - zero_ms) div slide_ms)"
    )


def time_of(tick: str) -> Column:
    """Return the timestamp of a tick in epoch milliseconds."""
    return F.expr(f"zero_ms + ({tick}) * slide_ms")


def parse_duration_ms(text: str) -> int:
    """Parse a duration such as ``500ms``, ``90s`` or ``2h`` into milliseconds. The default unit is seconds."""
    match = re.fullmatch(r"([0-9]+)([a-z]*)", text.strip().lower())
    if match is None or (match[2] or "s") not in MS_PER_UNIT:
        raise ValueError(
            f"{text!r} is not a duration; use a whole number and one of {list(MS_PER_UNIT)}"
        )
    return int(match[1]) * MS_PER_UNIT[match[2] or "s"]
