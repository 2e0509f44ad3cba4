"""Scan exactly the files listed in a DataFrame using one of Spark's file readers.

Explicit paths are passed to the reader one page at a time. No directory is listed, so the cost is
independent of other files in the directory, and those files are never opened. For large file counts,
files that tasks can open directly are read by :mod:`holdover.sources.small_files` instead.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdover.frames import create_local_df
from holdover.operators.joins import estimate_input_bytes
from holdover.sources.small_files import (
    Decoder,
    MissingFileError,
    check_mounted_files,
    read_small_files,
)
from holdover.storage.filesystem import escape_glob

FILES_PER_PAGE = 10_000
MAX_NAMED_FILES = 100


def scan_files(
    reader: DataFrameReader,
    schema: StructType,
    files: DataFrame,
    keep: Sequence[str],
    skip_first: bool,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Read records from ``files`` and attach its ``keep`` columns, optionally skipping each file's first record.

    ``decoder`` is used for files that tasks open directly and must produce the same records as the reader.
    """
    scan_with_reader = partial(_scan_pages, reader, schema, files, keep, skip_first)
    if decoder is None:
        return scan_with_reader(file_pages(files, keep))
    if (
        len(first_files := _select_file_metadata(files, keep).take(MAX_NAMED_FILES + 1))
        <= MAX_NAMED_FILES
    ):
        return scan_with_reader(itertools.batched(first_files, FILES_PER_PAGE))
    decoded_df, remaining_files_df = read_small_files(files, list(keep), decoder)
    if remaining_files_df is None:
        return decoded_df
    scanned_df = scan_with_reader(file_pages(remaining_files_df, keep))
    return scanned_df if decoded_df is None else decoded_df.union(scanned_df)


def _scan_pages(
    reader: DataFrameReader,
    schema: StructType,
    files: DataFrame,
    keep: Sequence[str],
    skip_first: bool,
    pages: Iterable[Sequence[Row]],
) -> DataFrame:
    spark = files.sparkSession
    columns = [f"`{name}`" for name in schema.names]
    passthrough_fields = [files.schema[name] for name in keep]
    metadata_schema = StructType(
        [
            *StructType().add("_number", "long").add("_file", "string"),
            *passthrough_fields,
        ]
    )
    file_ids, scans = itertools.count(1), []
    for page in pages:
        records_df = load_page(spark, reader.schema(schema), page)
        if keep or skip_first:
            metadata_df = create_local_df(
                spark, [(next(file_ids), *file[2:]) for file in page], metadata_schema
            )
            source_exprs = (
                f"{_scanned_file_expr()} AS _file",
                "_metadata.file_block_start = 0 AS _at_start",
            )
            records_df = records_df.selectExpr(*source_exprs, *columns).join(
                F.broadcast(metadata_df), "_file"
            )
        scans.append(records_df)
    if not scans:
        return create_local_df(
            spark, [], StructType([*passthrough_fields, *schema.toNullable()])
        )
    records_df = reduce(DataFrame.union, scans)
    if skip_first:
        is_first_record = F.arrow_udf(
            _flag_first_records, "boolean"
        ).asNondeterministic()
        records_df = records_df.filter(
            ~is_first_record(F.expr("if(_at_start, _number, 0)"))
        )
    return records_df.select(*keep, *columns)


def file_pages(files: DataFrame, keep: Sequence[str] = ()) -> Iterator[Sequence[Row]]:
    """Iterate over pages of file rows with the ``location``, ``published_length``, ``name`` and ``keep`` columns."""
    return itertools.batched(
        _select_file_metadata(files, keep).toLocalIterator(prefetchPartitions=True),
        FILES_PER_PAGE,
    )


def validated_file_pages(files: DataFrame) -> Iterator[Sequence[Row]]:
    """Yield :func:`file_pages`, raising if a file is missing or truncated.

    Large sets of mounted files are validated on the executors.
    """
    spark = files.sparkSession
    checked_on_executors = False
    for page in file_pages(files):
        remote_files = [file for file in page if not file.location.startswith("file:")]
        if not checked_on_executors and len(page) - len(remote_files) > MAX_NAMED_FILES:
            check_mounted_files(files)
            checked_on_executors = True
        if unchecked_files := remote_files if checked_on_executors else page:
            load_page(spark, spark.read.format("binaryFile"), unchecked_files)
        yield page


def load_page(
    spark: SparkSession, reader: DataFrameReader, page: Sequence[Row]
) -> DataFrame:
    """Plan the scan for a page of files, raising if any file is missing or truncated."""
    locations = [escape_glob(file.location) for file in page]
    try:
        scan_df = reader.load(locations)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingFileError(error.getMessageParameters()["path"]) from error
    # Planning already computed the total size, so fetch per-file sizes only on a mismatch.
    if estimate_input_bytes(scan_df) != sum(file.published_length for file in page):
        lengths = dict(
            spark.read.format("binaryFile")
            .load(locations)
            .selectExpr(_scanned_file_expr(), "length")
            .collect()
        )
        for file in page:
            if (length := lengths.get(file.name, 0)) < file.published_length:
                raise MissingFileError(
                    f"{file.location} has {length} of its {file.published_length} bytes"
                )
    return scan_df


def _select_file_metadata(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    location_expr = "(directory || '/' || path)"
    return files.selectExpr(
        f"{location_expr} AS location",
        "length AS published_length",
        f"{_strip_scheme(location_expr)} AS name",
        *keep,
    )


def _scanned_file_expr() -> str:
    """Build a SQL expression for a record's source path in Hadoop's format. Spark reports it as an encoded URI."""
    uri = "_metadata.file_path"
    return _strip_scheme(
        f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )


def _strip_scheme(location_expr: str) -> str:
    return (
        f"trim(LEADING '/' FROM substr({location_expr}, instr({location_expr}, '/')))"
    )


def _flag_first_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first record of each file, given each record's file ID (0 outside the file's first split).

    Text scans have no line numbers, and adding them with a window function would shuffle every record. A task
    reads its splits sequentially, so detecting a change of file ID is enough and the records stay in the JVM.
    """
    last_id = pa.array([0])
    for file_ids in batches:
        lagged_ids = pa.concat_arrays([last_id, file_ids])
        last_id = lagged_ids[-1:]
        yield pc.and_(
            pc.not_equal(file_ids, 0), pc.not_equal(file_ids, lagged_ids[:-1])
        )
