"""Shared price feed and request DataFrames used as report inputs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdover.operators.keyed import get_latest_per_key
from holdover.sources.tables import Tables


class PriceFeeds:
    """Accessor for the feeds of kind ``prices`` in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = Tables(spark, data_dir)
        self.history = self.tables.history("prices").pinned(manifest=True)

    @cached_property
    def records(self) -> DataFrame:
        return self.tables.read("price_rows")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.history.snapshots(self.records)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The raw requests, including duplicate deliveries."""
        return self.tables.read("requests")

    @cached_property
    def asked_skus(self) -> DataFrame:
        """The requested SKUs, as a minimal projection for hot key detection."""
        return self.deliveries.select("sku")

    def by_sku(self, *value_columns: str) -> DataFrame:
        """Deduplicate the price lists to the latest record per version and SKU."""
        return get_latest_per_key(self.snapshots, "sku", value_columns)

    def requests(self, *columns: str) -> DataFrame:
        """Return deduplicated requests with their active ``version``. Duplicates are identical in all columns."""
        versioned_requests = self.history.in_force(self.deliveries)
        return versioned_requests.select(
            "request_id", "feed_id", "version", *columns
        ).distinct()
