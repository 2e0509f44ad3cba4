"""Versioned snapshots of tables that are republished as files at irregular times."""

import sys

from pyspark import cloudpickle

from holdover.operators.history import History
from holdover.operators.windows import TickWindows
from holdover.schedule import Schedule
from holdover.sources.directories import directory_history
from holdover.sources.formats import HadoopFormat, KeyValueText, SparkFormat, TextLines
from holdover.sources.listing import list_directory
from holdover.sources.scans import MissingFileError
from holdover.sources.tables import Tables
from holdover.storage.publishing import Draft
from holdover.streaming.checkpoint import Tick
from holdover.streaming.lookups import WatchedLookup
from holdover.streaming.sinks import (
    CountSink,
    DistinctTickSink,
    TickSink,
    VersionSink,
    WindowCountSink,
)
from holdover.streaming.watcher import Watcher, WindowedWatcher

# Serialize task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "CountSink",
    "DistinctTickSink",
    "Draft",
    "HadoopFormat",
    "History",
    "KeyValueText",
    "MissingFileError",
    "Schedule",
    "SparkFormat",
    "Tables",
    "TextLines",
    "Tick",
    "TickSink",
    "TickWindows",
    "VersionSink",
    "WatchedLookup",
    "Watcher",
    "WindowCountSink",
    "WindowedWatcher",
    "directory_history",
    "list_directory",
]
