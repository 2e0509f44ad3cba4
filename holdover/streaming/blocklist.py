"""Filter a fact stream against blocklists that are republished as text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.functions.records import parse_list_items
from holdover.operators.enrichment import enrich
from holdover.operators.history import History
from holdover.operators.joins import duplicate_row_salt_expr
from holdover.operators.keyed import get_latest_per_key
from holdover.sources.tables import Tables
from holdover.streaming.batches import Batch
from holdover.streaming.feeds import Feeds, StreamJob, all_have_ticked
from holdover.streaming.state import PreparedVersions, Versions


class BlocklistFilter(StreamJob):
    """Routes every request, including duplicates, to the ``passed`` or ``blocked`` table.

    A request is blocked if its SKU is on any blocklist in effect at its arrival time. If a list's feed
    is lagging, its latest version is used and the request is re-evaluated once the feed catches up.
    """

    columns = ("request_id", "arrived_ms", "sku")
    unique_by = ()
    previews_early_rows = True

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        self._lists = PreparedVersions(self.table("lists"), self._blocked_skus)
        self.passed = self.table(
            "passed", "request_id long, arrived_ms long, sku string"
        )
        self.blocked = self.table(
            "blocked", "request_id long, arrived_ms long, sku string"
        )

    def mark_due(self, df: DataFrame, clocks: Feeds) -> DataFrame:
        return df.withColumn(
            "is_due",
            all_have_ticked(
                self.history(clocks, "blocklist").settings, self.time_column
            ),
        )

    def process(self, batch: Batch) -> None:
        history = self.history(batch.clocks, "blocklist")
        blocklists_df = self._lists.between(history, batch.first_ms, batch.last_ms)
        flagged_df = batch.rows.withColumn("blocked", F.lit(False))
        # Joining one list at a time keeps one row per input row, so duplicates need no regrouping.
        for feed in history.settings:
            versioned_df = history.in_force(
                history.of_feeds([feed.feed_id]).for_each_feed(flagged_df),
                keep_late=True,
            )
            feed_blocklist_df = blocklists_df.filter(f"feed_id = {feed.feed_id}")
            joined_df = enrich(
                versioned_df,
                feed_blocklist_df,
                "sku",
                fact_id=duplicate_row_salt_expr("request_id"),
                census=batch.rows.select("sku"),
            )
            flagged_df = joined_df.selectExpr(
                *self.columns, "blocked OR matched AS blocked"
            )
        flagged_df.persist()
        try:
            batch.commit(self.passed, flagged_df.filter("NOT blocked").drop("blocked"))
            batch.commit(self.blocked, flagged_df.filter("blocked").drop("blocked"))
        finally:
            flagged_df.unpersist()

    def _blocked_skus(self, history: History, versions: Versions) -> DataFrame:
        items_df = parse_list_items(self.tables.lines(history, only=versions))
        return get_latest_per_key(items_df.withColumnRenamed("value", "sku"), "sku")
