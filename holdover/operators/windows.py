"""Tick-based sliding windows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.operators.history import VERSION_KEY, History


@dataclass(frozen=True)
class TickWindows:
    """Windows of ``length`` ticks that end at each multiple of ``step`` up to the feed's last tick."""

    length: int
    step: int = 1

    def assign(self, history: History, df: DataFrame) -> DataFrame:
        """Explode each row into one row per window containing its ``tick``, adding the window's ``end_tick``."""
        with_bounds = history.with_clock(df).selectExpr(
            *df.columns,
            f"(tick + {self.step - 1}) div {self.step} * {self.step} AS first_end",
            f"least(tick + {self.length - 1}, last_tick) AS last_end",
        )
        return with_bounds.filter("first_end <= last_end").selectExpr(
            *df.columns,
            f"explode(sequence(first_end, last_end, {self.step})) AS end_tick",
        )

    def first_open_tick(self) -> Column:
        """Return the earliest tick of any window that ends after the row's ``last_tick``."""
        return F.expr(
            f"(last_tick div {self.step} + 1) * {self.step} - {self.length} + 1"
        )


def compute_version_weights(history: History, windows: TickWindows) -> DataFrame:
    """Count the ticks (``weight``) for which each version is active in each window."""
    ticks = windows.assign(history, history.timeline)
    return ticks.groupBy(*VERSION_KEY, "end_tick").agg(F.expr("count(*) AS weight"))


def summarize_snapshots(
    weighted_snapshots: DataFrame, key: str, value: str
) -> DataFrame:
    """Compute the tick count and the minimum, maximum and weighted mean of ``value`` per window and key.

    ``weighted_snapshots`` holds keyed snapshots joined to the result of :func:`compute_version_weights`,
    so a carried-forward snapshot is weighted by its tick count instead of being duplicated per tick.
    """
    return weighted_snapshots.groupBy("feed_id", "end_tick", key).agg(
        F.expr("sum(weight) AS n_ticks"),
        F.expr(f"min({value}) AS min_{value}"),
        F.expr(f"max({value}) AS max_{value}"),
        F.expr(
            f"double(sum({value} * weight)) / sum(if({value} IS NULL, NULL, weight)) AS avg_{value}"
        ),
    )


def top_n_per_window(totals: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` keys per window by ``measure`` with their rank (``place``), breaking ties by key.

    Spark limits each partition to ``n`` rows per window before the shuffle.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY feed_id, end_tick ORDER BY {measure} DESC, {key})"
    )
    return (
        totals.withColumn("place", rank)
        .filter(f"place <= {n}")
        .withColumn("place", F.expr("bigint(place)"))
    )
