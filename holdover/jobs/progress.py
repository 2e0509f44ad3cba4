"""Track each feed's high-water mark in a table's ``marks``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from holdover.frames import create_local_df
from holdover.operators.history import History
from holdover.operators.joins import broadcast_settings
from holdover.storage.table import StoredTable


def get_committed_ticks(table: StoredTable) -> dict[int, int]:
    """Return the last tick committed to the table for each feed."""
    return {
        int(name.removeprefix("feed ")): tick
        for name, tick in table.marks.items()
        if name.startswith("feed ")
    }


def build_tick_markers(ticks: Iterable[tuple[int, int]]) -> dict[str, int]:
    """Build the markers that record (feed_id, tick) pairs as committed."""
    return {f"feed {feed_id}": tick for feed_id, tick in ticks}


def get_pending_feeds(history: History, table: StoredTable) -> dict[int, int]:
    """Return the ``last_tick`` of each feed with ticks not yet committed to the table."""
    committed = get_committed_ticks(table)
    return {
        feed.feed_id: feed.last_tick
        for feed in history.settings
        if feed.last_tick > committed.get(feed.feed_id, 0)
    }


def with_committed_tick(
    history: History, df: DataFrame, table: StoredTable
) -> DataFrame:
    """Add each feed's last committed tick as ``finished_tick``, using 0 for feeds that are new to the table."""
    committed = get_committed_ticks(table)
    ticks = [
        (feed.feed_id, committed.get(feed.feed_id, 0)) for feed in history.settings
    ]
    progress_df = create_local_df(
        df.sparkSession, ticks, "feed_id long, finished_tick long"
    )
    return df.join(broadcast_settings(progress_df), "feed_id")


def filter_unprocessed_rows(
    history: History, df: DataFrame, table: StoredTable, tick_col: str = "version"
) -> DataFrame:
    """Return rows whose ``tick_col`` is greater than their feed's last committed tick in the table."""
    if not get_committed_ticks(table):
        return df
    return (
        with_committed_tick(history, df, table)
        .filter(f"{tick_col} > finished_tick")
        .select(*df.columns)
    )
