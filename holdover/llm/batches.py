"""Helpers for processing Arrow batches inside tasks, sliced to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdover.llm.corpus import text_or_empty

SLICE_BYTES = 1 << 20
ASCII_WHITESPACE = b" \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes. Nulls become empty, and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the bytes of ``text`` in an Arrow UDF. Only that column is sent to Python."""

    @F.arrow_udf(result_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, slice_bytes)]
        )

    return map_slices(text_bytes())


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_binary_array`. Offsets are measured in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about ``slice_bytes`` each, without splitting any value."""
    _, offsets = flatten_binary_array(values)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by a numeric key to about ``n_rows`` rows, keeping each key in a single batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        while len(keys) > n_rows and (
            split_at := np.searchsorted(keys, keys[n_rows - 1], "right")
        ) < len(keys):
            yield pending[:split_at]
            pending = pending[split_at:]
            keys = keys[split_at:]
    if pending:
        yield pending


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(count)`` for each group size in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE
) -> TokenizedTexts:
    """Tokenize texts into words, defined as maximal runs of non-separator bytes."""
    data, offsets = flatten_binary_array(texts)
    in_word = ~byte_membership_mask(data, separators)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = build_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )
