"""List, replay and read file system directories in batch mode, without a watcher."""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.frames import create_local_df
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import broadcast_settings
from holdover.parallel import run_in_parallel
from holdover.schedule import Schedule
from holdover.sources.formats import KeyValueText, TextLines
from holdover.sources.listing import list_directories, get_lister, single_directory_df
from holdover.sources.tables import SCHEMAS
from holdover.storage.filesystem import FileSystem
from holdover.storage.workspace import materialize


def directory_history(
    spark: SparkSession,
    directory: str,
    schedule: Schedule,
    arrivals: DataFrame | None = None,
) -> History:
    """Build a directory's history as feed 1, from ``schedule.start_ms`` up to its latest entry.

    File systems do not record arrival times, so an entry's arrival time defaults to its
    modification time unless ``arrivals`` provides a ``visible_ms`` for its ``path``.
    """
    if schedule.start_ms is None:
        raise ValueError("a replay needs the start_ms from which it runs")
    location = FileSystem(spark, directory).qualified(directory)
    if arrivals is None:
        arrivals = create_local_df(spark, [], "path string, visible_ms long")
    feed_cols = {"feed_id": F.lit(1).cast("long")}
    entries = _list_entries(
        single_directory_df(spark, location).withColumns(feed_cols),
        arrivals.withColumns(feed_cols),
        location,
    )
    clock = schedule.clock(schedule.start_ms)
    latest_ms = entries.selectExpr(
        f"coalesce(max(greatest(mtime_ms, visible_ms)), {clock.zero_ms})"
    ).first()[0]
    feed = (
        1,
        location,
        "files",
        clock.zero_ms,
        clock.slide_ms,
        clock.tick_of(latest_ms),
    )
    settings = (
        schedule.start_ms,
        schedule.new_files_only,
        schedule.remember_s,
        None,
        None,
        None,
    )
    return History(create_local_df(spark, [feed + settings], SCHEMAS["feeds"]), entries)


def build_history_from_listing(
    feeds: DataFrame, root: str, arrivals: DataFrame
) -> History:
    """Build the history of the feed directories under ``root``, up to each feed's ``last_tick``.

    Names and modification times come from the file system. ``arrivals`` is a log of ``feed_id``,
    ``path`` and ``visible_ms``; entries missing from it use their modification time as arrival time.
    """
    location = FileSystem(feeds.sparkSession, root).qualified(root)
    return History(
        feeds, _list_entries(feed_directories(feeds, location), arrivals, location)
    )


def feed_directories(feeds: DataFrame, root: str | None = None) -> DataFrame:
    """Return each ``feed_id`` with its absolute ``directory``.

    Pass ``root`` as the base directory when the feeds' ``watched_dir`` values are relative.
    """
    prefix = (
        ""
        if root is None
        else FileSystem(feeds.sparkSession, root).qualified(root) + "/"
    )
    return feeds.select(
        "feed_id", F.concat(F.lit(prefix), "watched_dir").alias("directory")
    )


def list_feeds(history: History, root: str) -> DataFrame:
    """List the current top-level entries in the feed directories, unfiltered."""
    location = FileSystem(history.feeds.sparkSession, root).qualified(root)
    return list_directories(
        feed_directories(history.feeds, location), get_lister(location)
    ).drop("directory")


def version_files(history: History, root: str | None = None) -> DataFrame:
    """Add each file's ``directory`` to the manifest so that a record format can read it."""
    return history.manifest.join(
        broadcast_settings(feed_directories(history.feeds, root)), "feed_id"
    )


def read_pairs(history: History, root: str | None = None) -> DataFrame:
    """Read key-value pairs from all versions' files, using each feed's record delimiter and key separator.

    Feeds with the same options share one scan.
    """
    spark = history.feeds.sparkSession
    feed_ids_by_format = defaultdict(list)
    for feed in history.settings:
        feed_ids_by_format[
            KeyValueText(feed.key_separator or "\t", feed.record_delimiter)
        ].append(feed.feed_id)
    files = version_files(history.pinned(manifest=True), root)
    scans = [
        partial(
            record_format.read,
            files.filter(F.col("feed_id").isin(feed_ids)),
            keep=[*VERSION_KEY, "entry_id"],
        )
        for record_format, feed_ids in feed_ids_by_format.items()
    ]
    empty_df = create_local_df(
        spark, [], "feed_id long, version long, entry_id long, key string, value string"
    )
    return reduce(DataFrame.unionByName, run_in_parallel(spark, scans), empty_df)


def read_lines(history: History, root: str | None = None) -> DataFrame:
    """Read each line's ``value`` with its version, ``until_tick`` and source file ``path`` and ``mtime_ms``.

    Each file with no lines and each version with no files yields one row with nulls in the missing columns.
    """
    history = history.pinned(manifest=True)
    lines = TextLines().read(
        version_files(history, root), keep=[*VERSION_KEY, "path", "mtime_ms"]
    )
    file_key = [*VERSION_KEY, "path"]
    files = history.versions.select(*VERSION_KEY).join(
        history.manifest.select(*file_key, "mtime_ms"), VERSION_KEY, "left"
    )
    placeholder_rows = files.join(
        lines.select(*file_key).distinct(), file_key, "left_anti"
    )
    rows = history.with_version(
        lines.unionByName(placeholder_rows, allowMissingColumns=True), "until_tick"
    )
    return rows.select(*VERSION_KEY, "until_tick", "path", "mtime_ms", "value")


def _list_entries(
    directories: DataFrame, arrivals: DataFrame, location: str
) -> DataFrame:
    """List ``directories`` and their immediate subdirectories on the file system of ``location``."""
    lister = get_lister(location)
    top_level = materialize(list_directories(directories, lister), "listing")
    subdirs = top_level.filter("is_dir").selectExpr(
        "feed_id", "path AS folder", "directory || '/' || path AS directory"
    )
    nested = list_directories(subdirs, lister).withColumn(
        "path", F.expr("folder || '/' || path")
    )
    first_seen = arrivals.groupBy("feed_id", "path").agg(
        F.expr("min(visible_ms) AS visible_ms")
    )
    listing = top_level.unionByName(nested.select(*top_level.columns)).join(
        first_seen, ["feed_id", "path"], "left"
    )
    entries = listing.selectExpr(
        "xxhash64(feed_id, path) AS entry_id",
        "feed_id",
        "path",
        "is_dir",
        "mtime_ms",
        "coalesce(visible_ms, mtime_ms) AS visible_ms",
        "length",
    )
    return materialize(entries, "entries")
