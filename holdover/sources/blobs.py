"""Read lines from text files stored in a binary table column."""

import codecs
import gzip
import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


def text_lines(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Explode files into one row per line, replacing ``zipped`` and ``content`` with ``byte_offset`` and ``value``.

    The output matches Hadoop's text reader: gzip content is decompressed, lines end at LF,
    CRLF or CR, a leading byte order mark is dropped, and invalid UTF-8 becomes U+FFFD. Offsets
    refer to decompressed bytes. Spark has no function to decompress a column, so files are split
    in Arrow batches, a few megabytes at a time regardless of their decompressed size.

    If ``delimiter`` is set, records are split on it instead and line endings are treated as data.
    """
    metadata_fields = [
        field for field in files.schema if field.name not in ("zipped", "content")
    ]
    metadata_cols = [field.name for field in metadata_fields]
    schema = (
        StructType(metadata_fields).add("byte_offset", "long").add("line", "binary")
    )
    decode_expr = "make_valid_utf8(string(line))"
    value_expr = (
        decode_expr if delimiter else rf"trim(TRAILING '\r\n' FROM {decode_expr})"
    )
    lines = files.mapInArrow(
        partial(_split_batches, delimiter=(delimiter or "").encode()), schema
    )
    return lines.selectExpr(*metadata_cols, "byte_offset", f"{value_expr} AS value")


def _split_batches(
    batches: Iterator[pa.RecordBatch], delimiter: bytes = b""
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns(["zipped", "content"])
        row_indices = []
        offsets = []
        lines = []
        buffered_bytes = 0
        for row_index, (zipped, content) in enumerate(
            zip(batch["zipped"], batch["content"], strict=True)
        ):
            for chunk_offsets, chunk in _split_file(
                content.as_py(), zipped.as_py(), delimiter
            ):
                row_indices.append(np.full(len(chunk), row_index))
                offsets.append(chunk_offsets)
                lines += chunk
                buffered_bytes += chunk_offsets[-1] - chunk_offsets[0] + len(chunk[-1])
                if buffered_bytes >= CHUNK_BYTES:
                    yield _build_line_batch(metadata, row_indices, offsets, lines)
                    row_indices = []
                    offsets = []
                    lines = []
                    buffered_bytes = 0
        if lines:
            yield _build_line_batch(metadata, row_indices, offsets, lines)


def _split_file(
    content: bytes, zipped: bool, delimiter: bytes = b""
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield ``(start offsets, complete lines)`` per chunk. Line endings are kept; a custom delimiter is stripped."""
    stream = gzip.open(io.BytesIO(content)) if zipped else io.BytesIO(content)
    offset, buffer = 0, stream.read(CHUNK_BYTES)
    if buffer == codecs.BOM_UTF8:
        return
    while buffer:
        lines = (
            _split_after(buffer, delimiter)
            if delimiter
            else buffer.splitlines(keepends=True)
        )
        next_chunk = stream.read(max(CHUNK_BYTES, len(lines[-1])))
        # The last line may continue in the next chunk, even if only with the LF of a CRLF.
        buffer = lines.pop() + next_chunk if next_chunk else b""
        if lines:
            boundaries = np.cumsum([offset, *map(len, lines)])
            if offset == 0:
                lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
            offset = boundaries[-1]
            yield boundaries[:-1], (
                [line.removesuffix(delimiter) for line in lines] if delimiter else lines
            )


def _split_after(text: bytes, delimiter: bytes) -> list[bytes]:
    *complete_records, remainder = text.split(delimiter)
    return [record + delimiter for record in complete_records] + (
        [remainder] if remainder else []
    )


def _build_line_batch(
    metadata: pa.RecordBatch, row_indices: list, offsets: list, lines: list
) -> pa.RecordBatch:
    line_metadata = metadata.take(np.concatenate(row_indices))
    with_offsets = line_metadata.append_column(
        "byte_offset", pa.array(np.concatenate(offsets))
    )
    return with_offsets.append_column("line", pa.array(lines, pa.binary()))
