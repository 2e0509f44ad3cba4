"""Streaming jobs driven by the clocks in the ``feeds`` table."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdover.frames import as_schema, create_local_df
from holdover.functions.clock import tick_of
from holdover.operators.history import History
from holdover.sources.tables import SCHEMAS, Tables
from holdover.streaming.batches import ClockedJob

Feeds = list[dict[str, Any]]
"""A point-in-time snapshot of the ``feeds`` table."""


class StreamJob(ClockedJob):
    """A job that reads the ``source`` table as a stream. Subclasses declare the ``columns`` they use.

    The job handles rows whose feed kind is in ``kinds``, or of any kind if it is empty. A row is buffered
    until its feed's ``last_tick`` reaches the tick of ``due_ms``. A tick's entries and records
    must be written to their tables before ``last_tick`` advances to that tick.
    """

    source = "requests"
    kinds: Sequence[str] = ("prices",)
    due_ms = "arrived_ms"
    unique_by = ("request_id",)
    columns: Sequence[str]

    def __init__(self, tables: Tables, folder: str):
        source_schema = as_schema(SCHEMAS[self.source])
        super().__init__(
            tables.spark,
            folder,
            StructType([source_schema[name] for name in self.columns]),
        )
        self.tables = tables

    def start(self, stream: DataFrame | None = None, **options) -> StreamingQuery:
        """Start the query on the source table, or on another stream with the same columns."""
        return super().start(
            self.tables.stream(self.source) if stream is None else stream, **options
        )

    def read_clocks(self) -> Feeds:
        return [
            feed.asDict()
            for feed in sorted(
                self.tables.read("feeds").collect(), key=lambda feed: feed.feed_id
            )
        ]

    def mark_due(self, df: DataFrame, clocks: Feeds) -> DataFrame:
        is_due = tick_of(self.due_ms) <= F.col("last_tick")
        return (
            self.history(clocks, *self.kinds)
            .with_clock(df)
            .select(*df.columns, is_due.alias("is_due"))
        )

    def history(self, clocks: Feeds, *kinds: str) -> History:
        """Return the history pinned at ``clocks`` for feeds of the given kinds (all feeds by default)."""
        feeds = [feed.values() for feed in clocks if not kinds or feed["kind"] in kinds]
        entries_df = self.tables.read("dir_entries")
        return History(
            create_local_df(self.spark, feeds, SCHEMAS["feeds"]),
            entries_df,
            is_pinned=True,
        )


def all_have_ticked(feeds: Sequence[Row], time_column: str) -> Column:
    """Return a predicate that is true once every feed has run the tick covering the row's event time."""
    min_progress_ms = min(
        (feed.zero_ms + feed.last_tick * feed.slide_ms for feed in feeds), default=None
    )
    return (
        F.lit(True)
        if min_progress_ms is None
        else F.col(time_column) <= min_progress_ms
    )
