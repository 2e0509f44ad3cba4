"""Streaming jobs that price each request using the price list in effect at its tick."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.records import parse_key_value_lines
from holdover.operators.enrichment import enrich, lookup_nearest_records
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.keyed import get_latest_per_key
from holdover.operators.windows import TickWindows, top_n_per_window
from holdover.sources.tables import Tables
from holdover.storage.table import every_part
from holdover.streaming.batches import Batch
from holdover.streaming.feeds import Feeds, StreamJob, all_have_ticked
from holdover.streaming.state import (
    AppendedTotals,
    PreparedVersions,
    UpsertedTotals,
    Versions,
)


class PricingJob(StreamJob):
    """Base class for jobs that use the price feeds. New versions are picked up between batches."""

    columns = ("request_id", "feed_id", "arrived_ms", "sku", "qty")
    values: Sequence[str] = ("price",)

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self.price_lists = PreparedVersions(
            self.table("price_lists"), self._price_lists
        )

    def priced(self, batch: Batch) -> DataFrame:
        """Enrich the batch's price feed requests with ``tick``, ``version``, ``matched`` and the value columns."""
        history = self.history(batch.clocks, "prices")
        prices_df = self.price_lists.between(history, batch.first_ms, batch.last_ms)
        requests_df = history.in_force(batch.rows)
        return enrich(
            requests_df,
            prices_df,
            "sku",
            fact_id="request_id",
            census=batch.rows.select("sku"),
        )

    def _price_lists(self, history: History, versions: Versions) -> DataFrame:
        return get_latest_per_key(
            history.snapshots(self.tables.read("price_rows"), only=versions),
            "sku",
            self.values,
        )


class PricedRequests(PricingJob):
    """Appends each request to a table with its price and amount."""

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._output = self.table(
            "priced_requests",
            """request_id long, feed_id long, tick long, version long, matched boolean,
               price decimal(12,2), amount decimal(38,2)""",
        )

    def process(self, batch: Batch) -> None:
        amount = "cast(qty * price AS decimal(38, 2)) AS amount"
        priced_df = self.priced(batch).selectExpr(
            "request_id", "feed_id", "tick", "version", "matched", "price", amount
        )
        batch.commit(self._output, priced_df)

    def result(self) -> DataFrame:
        return self._output.read()


class TitledRequests(PricingJob):
    """Enriches each request from its price list and from a title feed with an independent clock.

    The title feed is the first feed of kind ``pairs``. If a SKU has several titles, the maximum is used.
    Requests ahead of the title feed get the latest available title until the feed catches up.
    """

    columns = ("request_id", "feed_id", "arrived_ms", "sku")
    previews_early_rows = True

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._titles = PreparedVersions(self.table("titles"), self._title_lists)
        self._output = self.table(
            "titled_requests",
            "request_id long, feed_id long, price_version long, price decimal(12,2), title_version long, title string",
        )

    def mark_due(self, df: DataFrame, clocks: Feeds) -> DataFrame:
        is_title_feed_ready = all_have_ticked(
            self.history(clocks, "pairs").settings[:1], self.time_column
        )
        return (
            super()
            .mark_due(df, clocks)
            .withColumn("is_due", F.col("is_due") & is_title_feed_ready)
        )

    def process(self, batch: Batch) -> None:
        priced_df = self.priced(batch).selectExpr(
            "request_id",
            "arrived_ms",
            "sku",
            "feed_id AS price_feed_id",
            "version AS price_version",
            "price",
        )
        pairs_history = self.history(batch.clocks, "pairs")
        if pairs_history.settings:
            history = pairs_history.of_feeds([pairs_history.settings[0].feed_id])
            titles_df = self._titles.between(history, batch.first_ms, batch.last_ms)
            versioned_df = history.in_force(
                history.for_each_feed(priced_df), keep_late=True
            )
            joined_df = enrich(
                versioned_df,
                titles_df,
                "sku",
                fact_id="request_id",
                census=batch.rows.select("sku"),
            )
        else:
            joined_df = priced_df.selectExpr(
                "*", "bigint(NULL) AS version", "string(NULL) AS title"
            )
        enriched_df = joined_df.selectExpr(
            "request_id",
            "price_feed_id AS feed_id",
            "price_version",
            "price",
            "version AS title_version",
            "title",
        )
        batch.commit(self._output, enriched_df)

    def result(self) -> DataFrame:
        return self._output.read()

    def _title_lists(self, history: History, versions: Versions) -> DataFrame:
        pairs_df = parse_key_value_lines(
            self.tables.lines(history, only=versions).filter(r"contains(value, '\t')")
        )
        return pairs_df.groupBy(*VERSION_KEY, F.expr("key AS sku")).agg(
            F.expr("max(value) AS title")
        )


class RevenuePerTick(PricingJob):
    """Aggregates request counts and revenue per tick and category. New price lists never apply retroactively."""

    values = ("price", "category")

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        schema = "feed_id long, tick long, category string, n_requests long, n_valued long, revenue decimal(38,2)"
        self._totals = UpsertedTotals(
            self.spark, f"{folder}/revenue", schema, ["category"]
        )

    def process(self, batch: Batch) -> None:
        amounts_df = self.priced(batch).selectExpr(
            "feed_id",
            "tick",
            "category",
            "1 AS n_requests",
            "int(qty * price IS NOT NULL) AS n_valued",
            "coalesce(qty * price, 0) AS revenue",
        )
        self._totals.add(batch, amounts_df)

    def result(self) -> DataFrame:
        """Return revenue per tick. Running totals are computed on read, so a late request updates one stored row."""
        running_total = F.expr(
            "sum(revenue) OVER (PARTITION BY feed_id, category ORDER BY tick)"
        )
        return self._totals.read().withColumn("running_revenue", running_total)


class TopSkus(PricingJob):
    """Aggregates revenue per SKU and tick, so SKUs can be ranked over any sliding window."""

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        schema = "feed_id long, tick long, sku string, revenue decimal(38,2), n_requests long"
        self._totals = AppendedTotals(
            self.spark, f"{folder}/sku_revenue", schema, ["sku"]
        )

    def process(self, batch: Batch) -> None:
        amounts_df = self.priced(batch).selectExpr(
            "feed_id", "tick", "sku", "qty * price AS revenue", "1 AS n_requests"
        )
        self._totals.add(batch, amounts_df.filter("revenue IS NOT NULL"))

    def result(self, windows: TickWindows, n: int) -> DataFrame:
        """Return the top ``n`` SKUs by revenue for the window ending at each ``tick``."""
        # The totals are already partitioned by SKU, so the per-window aggregation needs no shuffle.
        sku_totals_df = self._totals.read()
        window_totals_df = (
            windows.assign(self.tables.history("prices"), sku_totals_df)
            .groupBy("feed_id", "end_tick", "sku")
            .agg(
                F.expr("sum(revenue) AS revenue"),
                F.expr("sum(n_requests) AS n_requests"),
            )
        )
        return top_n_per_window(window_totals_df, "sku", "revenue", n).selectExpr(
            "feed_id", "end_tick AS tick", "place", "sku", "revenue", "n_requests"
        )


class UnmatchedRequestRetries(PricingJob):
    """Buffers requests for unpublished SKUs and prices them once a later version includes the SKU.

    A request is ``resolved`` by the first version within ``patience_ticks`` that contains its SKU.
    Otherwise it is ``waiting`` until that timeout, then marked ``expired`` and written to the rejected table.
    Waiting requests are retried whenever new requests arrive or a feed advances.
    """

    columns = ("request_id", "feed_id", "arrived_ms", "sku")
    follows_clocks = True

    def __init__(self, tables: Tables, folder: str, patience_ticks: int):
        super().__init__(tables, folder)
        self._patience_ticks = patience_ticks
        schema = """request_id long, feed_id long, arrived_ms long, sku string, tick long, status string,
                    resolved_version long, price decimal(12,2)"""
        self.resolved = self.table("resolved", schema)
        self.rejected = self.table("rejected", schema)
        self.waiting = self.table("waiting", schema)

    def process(self, batch: Batch) -> None:
        history = self.history(batch.clocks, "prices")
        waiting_df = self.waiting.read().select(*self.columns)
        requests_df = batch.rows.filter("sku IS NOT NULL").unionByName(waiting_df)
        first_ms, last_ms = waiting_df.select(
            F.least(F.min("arrived_ms"), F.lit(batch.first_ms)),
            F.greatest(F.max("arrived_ms"), F.lit(batch.last_ms)),
        ).first()
        if first_ms is None:
            return
        timeout_ms = self._patience_ticks * max(
            (feed.slide_ms for feed in history.settings), default=0
        )
        prices_df = self.price_lists.between(history, first_ms, last_ms + timeout_ms)
        nearest_df = lookup_nearest_records(
            history,
            history.in_force(requests_df),
            prices_df,
            "sku",
            fact_id="request_id",
            census=requests_df.select("sku"),
        )
        deadline = f"tick + {self._patience_ticks}"
        retries_df = history.with_clock(
            nearest_df.filter("last_held.version IS DISTINCT FROM version")
        ).selectExpr(
            *self.columns,
            "tick",
            f"""CASE WHEN next_held.version <= {deadline} THEN 'resolved'
                     WHEN {deadline} <= last_tick THEN 'expired'
                     ELSE 'waiting' END AS status""",
            "if(status = 'resolved', next_held.version, NULL) AS resolved_version",
            "if(status = 'resolved', next_held.price, NULL) AS price",
        )
        retries_df.persist()
        try:
            batch.commit(self.resolved, retries_df.filter("status = 'resolved'"))
            batch.commit(self.rejected, retries_df.filter("status = 'expired'"))
            # Commit this table last, so that a retried batch reads the same waiting requests.
            batch.commit(
                self.waiting, retries_df.filter("status = 'waiting'"), drop=every_part
            )
        finally:
            retries_df.unpersist()

    def result(self) -> DataFrame:
        return (
            self.resolved.read()
            .union(self.rejected.read())
            .union(self.waiting.read())
            .drop("arrived_ms", "sku")
        )


class FrequentMisses(PricingJob):
    """Tracks the SKUs most often missing from the effective price list, using bounded state.

    Each feed keeps a Misra-Gries summary of ``n_counters`` SKUs. Each batch is counted exactly and
    merged into the summary, which undercounts by at most the feed's total misses / (n_counters + 1).
    Requests are not deduplicated.
    """

    columns = ("feed_id", "arrived_ms", "sku")
    unique_by = ()
    values = ()

    def __init__(self, tables: Tables, folder: str, n_counters: int = 500):
        super().__init__(tables, folder)
        self._n_counters = n_counters
        # For each feed, the row with a null SKU holds the exact total miss count.
        self._summary = self.table("miss_counters", "feed_id long, sku string, n long")

    def process(self, batch: Batch) -> None:
        history = self.history(batch.clocks, "prices")
        requests_df = history.in_force(batch.rows.filter("sku IS NOT NULL"))
        request_counts_df = requests_df.groupBy(*VERSION_KEY, "sku").agg(
            F.expr("count(*) AS n")
        )
        listed_skus_df = self.price_lists.between(
            history, batch.first_ms, batch.last_ms
        )
        misses_df = request_counts_df.join(
            listed_skus_df, [*VERSION_KEY, "sku"], "left_anti"
        )
        counts_df = (
            self._summary.read()
            .unionByName(
                misses_df.selectExpr("feed_id", "explode(array(sku, NULL)) AS sku", "n")
            )
            .groupBy("feed_id", "sku")
            .agg(F.expr("sum(n) AS n"))
        )
        # The total ranks first, followed by the n_counters tracked SKUs and then the first evicted SKU.
        cutoff_rank = self._n_counters + 2
        rank = F.expr(
            "row_number() OVER (PARTITION BY feed_id ORDER BY n DESC, sku NULLS FIRST)"
        )
        decrement = f"max(if(place = {cutoff_rank}, n, 0)) OVER (PARTITION BY feed_id)"
        summary_df = (
            counts_df.withColumn("place", rank)
            .filter(f"place <= {cutoff_rank}")
            .selectExpr("feed_id", "sku", f"n - if(sku IS NULL, 0, {decrement}) AS n")
        )
        batch.commit(self._summary, summary_df.filter("n > 0"), drop=every_part)

    def result(self, min_share: float) -> DataFrame:
        """Return every SKU with at least ``min_share`` of its feed's misses. May include SKUs just below that."""
        totals_df = self._summary.read().selectExpr(
            "feed_id",
            "sku",
            "max(n) OVER (PARTITION BY feed_id) AS n_feed_misses",
            "n AS n_misses",
        )
        adjusted_min_share = min_share - 1 / (self._n_counters + 1)
        return totals_df.filter(
            f"sku IS NOT NULL AND n_misses >= n_feed_misses * {adjusted_min_share}D"
        )
