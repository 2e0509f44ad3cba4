"""Cumulative positions over a fact stream, revalued with each new price list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.frames import create_local_df
from holdover.jobs.progress import get_committed_ticks, build_tick_markers
from holdover.operators.history import TICK_KEY, VERSION_KEY, History
from holdover.operators.joins import broadcast_settings
from holdover.sources.tables import Tables
from holdover.storage.table import every_part
from holdover.streaming.batches import Batch
from holdover.streaming.pricing import PricingJob
from holdover.streaming.state import AppendedTotals

VALUATION_SCHEMA = """feed_id long, tick long, version long, n_positions long, n_unpriced long,
    total_value decimal(38,2), revaluation decimal(38,2)"""


class PositionValues(PricingJob):
    """Maintains one row per tick with the value of all units requested so far, using the active price list.

    A SKU's position is its cumulative ``qty``; unpriced positions are valued at 0. ``revaluation`` is the
    change in value of the previous tick's positions caused by a new version. Each step values the ticks
    elapsed since the previous step, and recomputes any ticks affected by late-arriving requests.
    """

    follows_clocks = True

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        schema = "feed_id long, tick long, sku string, units long"
        self._movements = AppendedTotals(
            self.spark, f"{folder}/movements", schema, ["sku"]
        )
        self._values = self.table("values", VALUATION_SCHEMA)

    def process(self, batch: Batch) -> None:
        if batch.is_in(self._values):
            return
        history = self.history(batch.clocks, "prices")
        committed_ticks = get_committed_ticks(self._values)
        valid_through = {
            feed.feed_id: committed_ticks.get(feed.feed_id, 0)
            for feed in history.settings
        }
        if batch.first_ms is not None:
            requests = history.in_force(batch.rows.dropna(subset=["sku", "qty"]))
            self._movements.add(batch, requests.withColumnRenamed("qty", "units"))
            for feed_id, min_tick in (
                requests.groupBy("feed_id").min("tick").collect()
                if committed_ticks
                else []
            ):
                valid_through[feed_id] = min(valid_through[feed_id], min_tick - 1)
        stale_feeds = [
            feed
            for feed in history.settings
            if valid_through[feed.feed_id] < feed.last_tick
        ]
        if not stale_feeds:
            return

        first_ms = min(
            feed.zero_ms + valid_through[feed.feed_id] * feed.slide_ms
            for feed in stale_feeds
        )
        last_ms = max(
            feed.zero_ms + feed.last_tick * feed.slide_ms for feed in stale_feeds
        )
        base_ticks = [
            (feed.feed_id, valid_through[feed.feed_id]) for feed in stale_feeds
        ]
        base_ticks = broadcast_settings(
            create_local_df(self.spark, base_ticks, "feed_id long, base_tick long")
        )
        prices = self.price_lists.between(history, first_ms, last_ms)
        valuations_df = value_positions(
            history, self._movements.read(), prices, base_ticks
        )
        unchanged_df = (
            self._values.read()
            .join(base_ticks, "feed_id", "left")
            .filter("(tick > base_tick) IS NOT TRUE")
        )
        markers = build_tick_markers(
            (feed.feed_id, feed.last_tick) for feed in stale_feeds
        )
        batch.commit(
            self._values,
            unchanged_df.drop("base_tick").unionByName(valuations_df),
            every_part,
            **markers,
        )

    def result(self) -> DataFrame:
        return self._values.read()


def value_positions(
    history: History, movements: DataFrame, prices: DataFrame, base_ticks: DataFrame
) -> DataFrame:
    """Compute :data:`VALUATION_SCHEMA` rows for the ticks after each feed's ``base_tick``.

    ``movements`` holds the ``units`` per feed, SKU and tick. A position is evaluated only when it changes
    or is carried forward into a new version. Per-tick values are running sums of these deltas.
    """
    sku_window = "OVER (PARTITION BY feed_id, sku ORDER BY tick)"
    timeline = history.with_version(
        history.timeline.drop("tick_ms"), "ordinal", "n_versions"
    )
    grouped = movements.join(base_ticks, "feed_id").groupBy(
        "feed_id", "sku", F.expr("greatest(tick, base_tick) AS tick")
    )
    positions = (
        history.join_per_tick(grouped.agg(F.expr("sum(units) AS units")), timeline)
        .selectExpr(
            "*",
            f"sum(units) {sku_window} AS held",
            f"coalesce(lead(ordinal) {sku_window}, n_versions) AS held_until",
        )
        .selectExpr(
            *TICK_KEY,
            "sku",
            "units",
            "held",
            "posexplode(sequence(ordinal, held_until)) AS (n_carries, ordinal)",
        )
        .filter("n_carries = 0 OR held != 0")
    )
    prices = history.with_version(prices, "ordinal").drop("version")
    # A carried-forward position is added in full as the version's opening balance, before any of its ticks.
    deltas = positions.join(prices, ["feed_id", "sku", "ordinal"], "left").selectExpr(
        "feed_id",
        "ordinal",
        "if(n_carries = 0, tick, NULL) AS tick",
        "price",
        "if(n_carries = 0, units, held) AS added",
        "int(held != 0) - int(held != added) AS opened",
    )
    tick_deltas = deltas.groupBy("feed_id", "ordinal", "tick").agg(
        F.expr("sum(opened) AS opened"),
        F.expr("sum(if(price IS NULL, opened, 0)) AS unpriced"),
        F.expr("sum(added * price) AS worth"),
    )
    timeline_with_deltas = timeline.unionByName(tick_deltas, allowMissingColumns=True)
    cumulative_window = "OVER (PARTITION BY feed_id, ordinal ORDER BY tick NULLS FIRST)"
    previous_value = "lag(total_value) OVER (PARTITION BY feed_id ORDER BY tick)"
    return (
        timeline_with_deltas.selectExpr(
            *VERSION_KEY,
            "tick",
            f"coalesce(sum(opened) {cumulative_window}, 0) AS n_positions",
            f"coalesce(sum(unpriced) {cumulative_window}, 0) AS n_unpriced",
            f"coalesce(sum(worth) {cumulative_window}, 0) AS total_value",
            f"coalesce(sum(if(tick IS NULL, worth, NULL)) {cumulative_window}, 0) AS carried_value",
        )
        .filter("version IS NOT NULL")
        .withColumn(
            "revaluation",
            F.expr(
                f"if(tick = version AND tick > 1, carried_value - {previous_value}, 0)"
            ),
        )
        .join(base_ticks, "feed_id")
        .filter("tick > base_tick")
        .select(
            *TICK_KEY,
            "version",
            "n_positions",
            "n_unpriced",
            "total_value",
            "revaluation",
        )
    )
