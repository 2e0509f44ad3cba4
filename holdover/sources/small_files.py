"""Read many small files from a mounted file system directly in executor tasks.

Spark's built-in readers collect the name and status of every file on the driver and launch a task for every few
dozen files. This module repartitions the file listing instead, and each task opens the files in its partition.
"""

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdover.sources.blobs import CHUNK_BYTES, text_lines

MAX_SMALL_BYTES = 4 << 20
BYTES_PER_TASK = 64 << 20
OPEN_COST_BYTES = 4 << 10
MIN_FILES_PER_TASK = 500
PARTS_PER_BATCH = 500

# Compression formats that require Spark's built-in readers.
UNSUPPORTED_COMPRESSION_PATTERN = (
    r"(?i:\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd))(?<!\.gz)\z"
)


class MissingFileError(FileNotFoundError):
    """Raised when a version cannot be read in full because one of its files is missing or truncated."""

    def __init__(self, detail: str):
        super().__init__(
            f"published files must stay in place while their version is retained: {detail}"
        )


@dataclass(frozen=True)
class Decoder:
    """Defines how tasks decode file contents into the same records as Spark's built-in reader.

    ``decode`` replaces the ``_location`` and ``_content`` columns with the record columns. ``takes`` is a SQL
    predicate that selects eligible files. ``understands`` is an optional compatibility check on their paths;
    the decoder is used only if all of them pass.
    """

    decode: Callable[[DataFrame], DataFrame]
    takes: str = "true"
    understands: Callable[[str], bool] | None = None


def text_decoder(delimiter: str | None, skip_header: bool) -> Decoder:
    """Build a decoder that splits plain and gzip files into lines, or records terminated by ``delimiter``."""

    def decode(files_df: DataFrame) -> DataFrame:
        labels = F.struct(
            F.lit(0).alias("_filler"), *files_df.drop("_location", "_content").columns
        ).alias("labels")
        blobs_df = files_df.select(
            labels,
            F.expr("endswith(_location, '.gz') AS zipped"),
            F.expr("_content AS content"),
        )
        lines_df = text_lines(blobs_df, delimiter)
        return (
            (lines_df.where("byte_offset > 0") if skip_header else lines_df)
            .select("labels.*", "value")
            .drop("_filler")
        )

    return Decoder(decode, f"_location NOT RLIKE r'{UNSUPPORTED_COMPRESSION_PATTERN}'")


def parquet_decoder(schema: StructType) -> Decoder | None:
    """Build a decoder for Parquet files that contain every declared column with an exact name and type match.

    Return None if ``schema`` cannot be converted to Arrow.
    """
    schema = schema.toNullable()
    try:
        declared = to_arrow_schema(schema)
    except TypeError:
        return None

    def decode(files_df: DataFrame) -> DataFrame:
        blobs_df = files_df.drop("_location")
        return blobs_df.mapInArrow(
            partial(_decode_parquet_batches, declared),
            StructType([*blobs_df.drop("_content").schema, *schema]),
        )

    return Decoder(decode, understands=partial(_matches_declared_schema, declared))


def read_small_files(
    files_df: DataFrame, keep: list[str], decoder: Decoder
) -> tuple[DataFrame | None, DataFrame | None]:
    """Read eligible small files and return their records and the remaining files. Either is None if there are none.

    A validation job first checks that no eligible file is missing or truncated, collecting one row per task.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    locations_df = files_df.withColumn("_location", F.expr("directory || '/' || path"))
    is_small = f"(startswith(_location, 'file:') AND length <= {MAX_SMALL_BYTES} AND {decoder.takes}) IS TRUE"
    partition_stats = _collect_file_stats(locations_df, is_small, decoder.understands)
    n_files = sum(stats.n_files for stats in partition_stats)
    if not n_files or not all(stats.understood for stats in partition_stats):
        return None, files_df
    cost_bytes = (
        sum(stats.n_bytes for stats in partition_stats) + n_files * OPEN_COST_BYTES
    )
    n_tasks = math.ceil(
        max(min(parallelism, n_files / MIN_FILES_PER_TASK), cost_bytes / BYTES_PER_TASK)
    )
    small_files_df = locations_df.where(is_small).selectExpr(
        "_location", "length AS _length", *keep
    )
    content_schema = StructType(list(small_files_df.drop("_length").schema)).add(
        "_content", "binary"
    )
    records_df = decoder.decode(
        small_files_df.repartition(n_tasks, "_location").mapInArrow(
            _read_file_contents, content_schema
        )
    )
    remaining_df = locations_df.where(f"NOT ({is_small})").drop("_location")
    return records_df, (
        remaining_df if any(stats.n_left for stats in partition_stats) else None
    )


def check_mounted_files(files_df: DataFrame) -> None:
    """Check on the executors that no listed file on a mounted file system is missing or truncated."""
    _collect_file_stats(
        files_df.withColumn("_location", F.expr("directory || '/' || path")),
        "startswith(_location, 'file:')",
    )


def _collect_file_stats(
    locations_df: DataFrame,
    predicate: str,
    understands: Callable[[str], bool] | None = None,
) -> list[Row]:
    """Collect per-partition stats for files matching the SQL ``predicate``. Raise if any is missing or truncated."""
    parallelism = locations_df.sparkSession.sparkContext.defaultParallelism
    flagged_df = locations_df.selectExpr(
        "_location", "length", f"{predicate} AS chosen"
    ).repartition(parallelism, "_location")
    stats_schema = (
        "n_files long, n_bytes long, n_left long, understood boolean, damage string"
    )
    partition_stats = flagged_df.mapInArrow(
        partial(_inspect_files, understands), stats_schema
    ).collect()
    for stats in partition_stats:
        if stats.damage is not None:
            raise MissingFileError(stats.damage)
    return partition_stats


def _inspect_files(
    understands: Callable[[str], bool] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_files = 0
    n_bytes = 0
    n_remaining = 0
    all_supported = True
    first_error = None
    for batch in batches:
        selected = batch.filter(batch["chosen"])
        n_remaining += len(batch) - len(selected)
        for location, length in zip(
            selected["_location"].to_pylist(),
            selected["length"].to_pylist(),
            strict=True,
        ):
            size, error = _check_file_size(location, length)
            n_files = n_files + 1
            n_bytes = n_bytes + size
            first_error = first_error or error
            if understands and all_supported and size and not first_error:
                all_supported = understands(_mounted_path(location))
    stats = {
        "n_files": [n_files],
        "n_bytes": [n_bytes],
        "n_left": [n_remaining],
        "understood": [all_supported],
    }
    yield pa.RecordBatch.from_pydict(
        {**stats, "damage": pa.array([first_error], pa.string())}
    )


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each file and replace ``_length`` with ``_content``, yielding batches of a few megabytes."""
    for batch in batches:
        labels = batch.drop_columns(["_length"])
        contents = []
        n_bytes = 0
        files = zip(
            batch["_location"].to_pylist(), batch["_length"].to_pylist(), strict=True
        )
        for end, (location, length) in enumerate(files, 1):
            size, error = _check_file_size(location, length)
            if error:
                raise MissingFileError(error)
            with open(_mounted_path(location), "rb", buffering=0) as file:
                contents.append(file.readall())
            if (n_bytes := n_bytes + size) >= CHUNK_BYTES or end == len(batch):
                yield labels[end - len(contents) : end].append_column(
                    "_content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0


def _matches_declared_schema(declared: pa.Schema, path: str) -> bool:
    """Return whether a Parquet file can be read without Spark's name resolution, casts or legacy datetime rebasing."""
    try:
        with pa.OSFile(path) as file:
            file_schema = pq.ParquetFile(file).schema_arrow
    except (OSError, pa.ArrowException):
        return False
    metadata = file_schema.metadata or {}
    column_types = dict(zip(file_schema.names, file_schema.types, strict=True))
    needs_rebase = (
        b"org.apache.spark.legacyDateTime" in metadata
        or metadata.get(b"org.apache.spark.version", b"3") < b"3"
    )
    return not needs_rebase and all(
        column_types.get(field.name) == field.type for field in declared
    )


def _decode_parquet_batches(
    declared: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def concat_with_labels(
        labels: pa.RecordBatch, parts: list[pa.RecordBatch], file_indices: list[int]
    ) -> list[pa.RecordBatch]:
        records = (
            pa.concat_tables(pa.table(part) for part in parts)
            .combine_chunks()
            .select(declared.names)
        )
        record_labels = labels.take(np.repeat(file_indices, list(map(len, parts))))
        columns = [*record_labels.columns, *records.cast(declared).columns]
        return pa.table(columns, [*labels.schema.names, *declared.names]).to_batches()

    for batch in batches:
        labels, parts, file_indices, n_bytes = (
            batch.drop_columns(["_content"]),
            [],
            [],
            0,
        )
        for file_index, content in enumerate(batch["_content"].to_pylist()):
            if not content:
                continue
            file = pq.ParquetFile(pa.BufferReader(content))
            for part in file.iter_batches(columns=declared.names, use_threads=False):
                parts.append(part)
                file_indices.append(file_index)
                if (
                    n_bytes := n_bytes + part.get_total_buffer_size()
                ) >= CHUNK_BYTES or len(parts) >= PARTS_PER_BATCH:
                    yield from concat_with_labels(labels, parts, file_indices)
                    parts, file_indices, n_bytes = [], [], 0
        if parts:
            yield from concat_with_labels(labels, parts, file_indices)


def _check_file_size(location: str, published_length: int) -> tuple[int, str | None]:
    """Return the file size and an error detail, which is None unless the file is missing or truncated."""
    try:
        size = os.stat(_mounted_path(location)).st_size
    except (FileNotFoundError, NotADirectoryError):
        return 0, location
    return size, (
        f"{location} has {size} of its {published_length} bytes"
        if size < published_length
        else None
    )


def _mounted_path(location: str) -> str:
    return "/" + location.removeprefix("file:").lstrip("/")
