"""Running totals over a fact stream that reset with each new version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.sources.tables import Tables
from holdover.streaming.batches import Batch
from holdover.streaming.feeds import StreamJob
from holdover.streaming.state import AppendedTotals


class UnitsPerVersion(StreamJob):
    """Sums the units requested per SKU since the feed's price list was last replaced."""

    columns = ("request_id", "feed_id", "arrived_ms", "sku", "qty")

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables, folder)
        schema = "feed_id long, tick long, sku string, version long, units long"
        self._totals = AppendedTotals(
            self.spark, f"{folder}/units", schema, ["sku", "version"]
        )

    def process(self, batch: Batch) -> None:
        requests_df = self.history(batch.clocks, "prices").in_force(
            batch.rows.filter("sku IS NOT NULL")
        )
        self._totals.add(
            batch, requests_df.withColumn("units", F.expr("coalesce(qty, 0)"))
        )

    def result(self) -> DataFrame:
        """Return units per tick. Running totals are computed on read, so late requests rewrite no stored rows."""
        running_total = "sum(units) OVER (PARTITION BY feed_id, version, sku ORDER BY tick) AS running_units"
        return self._totals.read().selectExpr(
            "feed_id", "sku", "tick", "version", "units", running_total
        )
