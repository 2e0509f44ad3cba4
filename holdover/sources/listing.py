"""List file system directories as DataFrames without opening any files.

Spark's ``binaryFile`` source omits subdirectories, hidden files and zero-byte files, all of which
are needed here. Instead, mounted directories are listed in parallel on executors, and all others
are listed using the application's Hadoop configuration. A single directory listing cannot be
parallelized; if a directory is too large to list on every tick, consume its arrival notifications
with :class:`holdover.streaming.arrivals.VersionLog`.
"""

import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from holdover.frames import create_local_df
from holdover.storage.filesystem import FileSystem, escape_glob
from holdover.storage.workspace import work_folder

Entry = tuple[str, bool, int, int]
Lister = Callable[[DataFrame], DataFrame]
"""Expands each ``directory`` row into one row per entry, appending the :data:`LISTING_SCHEMA` columns."""

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_dir": pa.bool_(),
        "mtime_ms": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
    }
)
"""A failed directory listing produces a row with only ``error`` set."""

# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
}

PAGE_ENTRIES = 50_000


def list_directory(spark: SparkSession, directory: str) -> DataFrame:
    """List a directory non-recursively, returning each entry's ``path``, ``is_dir``, ``mtime_ms`` and ``length``."""
    location = FileSystem(spark, directory).qualified(directory)
    return _raise_on_listing_error(
        get_lister(location)(single_directory_df(spark, location))
    ).drop("directory")


def list_directories(directories: DataFrame, lister: Lister | None = None) -> DataFrame:
    """List the absolute ``directory`` of each row, keeping its columns. A listing error fails the job."""
    repartitioned = directories.repartition(
        directories.sparkSession.sparkContext.defaultParallelism, "directory"
    )
    return _raise_on_listing_error((lister or list_on_executors)(repartitioned))


def single_directory_df(spark: SparkSession, location: str) -> DataFrame:
    """Build the one-row :data:`Lister` input for a single directory."""
    return spark.range(1, numPartitions=1).select(F.lit(location).alias("directory"))


def get_lister(location: str, client: str = "hadoop") -> Lister:
    """Return the lister for a scheme-qualified location. Mounted paths need no client.

    The ``hadoop`` client uses the same endpoints and credentials as file reads. The ``arrow`` client
    runs on executors with each machine's own; this function fails fast if it cannot be created.
    """
    if client not in ("hadoop", "arrow"):
        raise ValueError(f"the listing client must be hadoop or arrow, not {client}")
    if location.startswith("file:"):
        return list_on_executors
    if client == "hadoop":
        return list_through_hadoop
    _arrow_location(location)
    return list_on_executors


def list_on_executors(directories: DataFrame) -> DataFrame:
    """List directories on mounted paths or Arrow file systems, using the executors' credentials."""
    return directories.mapInArrow(
        partial(_listing_pages, _task_entries), _listing_schema(directories)
    )


def list_through_hadoop(directories: DataFrame) -> DataFrame:
    """List directories on any file system, using the credentials in the Hadoop configuration.

    Python workers cannot access Hadoop clients, so the driver paginates the listing and spills
    each full page to the shared work directory, holding one page in memory at a time.
    """
    spark = directories.sparkSession
    schema = _listing_schema(directories)

    def iter_entries(directory: str) -> Iterator[Entry]:
        try:
            yield from FileSystem(spark, directory).entries(directory)
        except Py4JJavaError as error:
            raise OSError(
                (error.java_exception.getCause() or error.java_exception).toString()
            ) from error

    arrow_schema = to_arrow_schema(directories.schema)
    batches = (
        pa.RecordBatch.from_pylist([row.asDict()], arrow_schema)
        for row in directories.toLocalIterator()
    )
    spill_dir = work_folder(spark, "listing")
    buffer = []
    n_buffered = 0
    spilled = False
    for page in _listing_pages(iter_entries, batches):
        buffer.append(page)
        if (n_buffered := n_buffered + len(page)) >= PAGE_ENTRIES:
            spark.createDataFrame(pa.Table.from_batches(buffer), schema).write.mode(
                "append"
            ).parquet(spill_dir)
            buffer, n_buffered, spilled = [], 0, True
    remainder = (
        spark.createDataFrame(pa.Table.from_batches(buffer), schema)
        if buffer
        else create_local_df(spark, [], schema)
    )
    return (
        spark.read.schema(schema).parquet(escape_glob(spill_dir)).unionByName(remainder)
        if spilled
        else remainder
    )


def _raise_on_listing_error(listed: DataFrame) -> DataFrame:
    return listed.where("if(error IS NULL, true, raise_error(error))").drop("error")


def _listing_schema(directories: DataFrame) -> StructType:
    return StructType([*directories.schema, *from_arrow_schema(LISTING_SCHEMA)])


def _listing_pages(
    entries: Callable[[str], Iterable[Entry]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, directory in enumerate(batch["directory"].to_pylist()):
            try:
                for page in itertools.batched(entries(directory), PAGE_ENTRIES):
                    yield _build_page(
                        batch, row_index, [(*entry, None) for entry in page]
                    )
            except Exception as error:
                yield _build_page(
                    batch,
                    row_index,
                    [(None, None, None, None, f"cannot list {directory}: {error}")],
                )


def _build_page(
    batch: pa.RecordBatch, row_index: int, listed: list[tuple]
) -> pa.RecordBatch:
    page = batch.take([row_index] * len(listed))
    for field, values in zip(LISTING_SCHEMA, zip(*listed, strict=True), strict=True):
        page = page.append_column(field, pa.array(values, field.type))
    return page


def _task_entries(directory: str) -> Iterator[Entry]:
    if directory.startswith(("/", "file:")):
        return _mounted_entries("/" + directory.removeprefix("file:").lstrip("/"))
    return _arrow_entries(*_arrow_location(directory))


def _arrow_location(directory: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop location to an Arrow file system and path.

    Hadoop paths are not percent-encoded, so only the scheme and authority can be parsed as a URI.
    """
    scheme, _, remainder = directory.partition("://")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"Arrow has no client for {directory}")
    authority, _, path = remainder.partition("/")
    fs, root = pyarrow.fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}://{authority}/")
    return fs, f"{root.rstrip('/')}/{path}"


def _mounted_entries(path: str) -> Iterator[Entry]:
    with os.scandir(path) as listing:
        for entry in listing:
            # Skip temporary files renamed before the stat call, and non-UTF-8 names, which Spark cannot open.
            with suppress(FileNotFoundError, UnicodeDecodeError):
                name, status, is_dir = (
                    os.fsencode(entry.name).decode(),
                    entry.stat(),
                    entry.is_dir(),
                )
                yield name, is_dir, status.st_mtime_ns // 1_000_000, (
                    0 if is_dir else status.st_size
                )


def _arrow_entries(fs: pyarrow.fs.FileSystem, path: str) -> Iterator[Entry]:
    for info in fs.get_file_info(pyarrow.fs.FileSelector(path)):
        is_dir = info.type == pyarrow.fs.FileType.Directory
        mtime_ns = info.mtime_ns
        if mtime_ns is None:
            # Object store directories have no modification time, so use the latest among their children.
            children = fs.get_file_info(pyarrow.fs.FileSelector(info.path))
            mtime_ns = max((child.mtime_ns or 0 for child in children), default=0)
        yield info.base_name, is_dir, mtime_ns // 1_000_000, 0 if is_dir else info.size
