"""Parquet source tables for watched directories, their files and the facts that reference them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.operators.history import History
from holdover.sources.blobs import text_lines
from holdover.storage.filesystem import escape_glob

SCHEMAS = {
    "feeds": """feed_id long, watched_dir string, kind string, zero_ms long, slide_ms long,
        last_tick long, start_ms long, new_files_only boolean, min_remember_s long,
        shared_remember_s long, record_delimiter string, key_separator string""",
    "outages": "feed_id long, kind string, from_ms long, to_ms long, cause string",
    "dir_entries": """entry_id long, feed_id long, path string, is_dir boolean, mtime_ms long,
        visible_ms long, length long""",
    "entry_changes": "entry_id long, kind string, at_ms long",
    "raw_files": "entry_id long, content binary",
    "price_rows": """entry_id long, line_no long, sku string, title string, category string,
        price decimal(12,2), replaced_by string, changed_at timestamp_ntz, tags array<string>,
        pack struct<units: int, grams: int>""",
    "range_rows": "entry_id long, line_no long, first_address long, last_address long, area string",
    "rule_rows": "entry_id long, line_no long, prefix string, min_qty int, decision string",
    "weight_rows": "entry_id long, line_no long, feature string, weight double",
    "requests": """request_id long, feed_id long, arrived_ms long, event_ms long, visitor_id long,
        sku string, qty int, channel string, address long, route string, accepted boolean""",
}

RECORD_TABLES = {
    "prices": "price_rows",
    "ranges": "range_rows",
    "rules": "rule_rows",
    "weights": "weight_rows",
}


@dataclass(frozen=True)
class Tables:
    """Reads tables from a folder where each is a Parquet file or directory named ``<name>.parquet``.

    Every call refreshes the file listing, so long-running jobs see newly added data.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{escape_glob(self.folder)}/{name}.parquet"
        )

    def stream(self, name: str, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read a table as a stream, processing any backlog in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The streaming file source accepts a single file only if its path is a glob pattern.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)

    def history(self, *kinds: str) -> History:
        """Return the history for feeds of the given kinds, or for all feeds by default."""
        feeds_df = self.read("feeds")
        if kinds:
            feeds_df = feeds_df.filter(F.col("kind").isin(*kinds))
        return History(feeds_df, self.read("dir_entries"))

    def lines(
        self, history: History, only: Iterable[tuple[int, int]] | None = None
    ) -> DataFrame:
        """Return text feed snapshots with one row per line. Only admitted files are split into lines."""
        return text_lines(
            history.snapshots(
                self.read("raw_files"), only, ["endswith(path, '.gz') AS zipped"]
            )
        )
