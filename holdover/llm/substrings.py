"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A suffix array of a large corpus does not fit in memory, so the strings are first partitioned by content.
Each *window* of ``min_length`` bytes has an *anchor* (its minimizer, the short substring with the lowest
hash), and consecutive windows that share an anchor form a *piece*. Identical windows have identical
anchors, so they are shuffled to the same task, and anchors that occur only once can be dropped. Each task
shards its pieces, computes the Burrows-Wheeler transform (BWT) of each shard, merges the transforms, and
finds the repeats from the longest common prefix (LCP) lengths.

Identical pieces are deduplicated and shuffled once, with a count. A skewed anchor with too many distinct
pieces is split recursively on longer surrounding context, down to single windows, to bound group size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdover.llm import bwt
from holdover.llm.batches import (
    flatten_binary_array,
    run_start_mask,
    slice_by_bytes,
    text_bytes,
    rebatch_by_key,
)
from holdover.llm.corpus import (
    DOCUMENT_KEY,
    materialize_with_cleanup,
    document_key,
    join_documents,
    stored,
    repartition_small_input,
)
from holdover.operators.joins import duplicate_row_salt_expr, find_hot_keys, lookup

LOCATION_SCHEMA = "doc long, variant long, start long, length long, anchor long, key long, piece binary"
PART_SCHEMA = "parent binary, shift long, piece binary, key long, anchor long, copies long, content binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SCAN_BYTES = 1 << 17
SPLIT_FACTOR = 8


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeat search. Only ``min_length`` affects the result; the rest tune task size.

    Each merge processes about ``pieces_per_merge`` pieces in ``n_shards`` shards, and a key with more than
    ``max_group`` distinct pieces is split.
    """

    min_length: int = 400
    n_shards: int = 8
    pieces_per_merge: int = 512
    max_group: int = 2048

    def __post_init__(self):
        if (
            min(self.min_length, self.n_shards, self.pieces_per_merge, self.max_group)
            < 1
        ):
            raise ValueError("all settings of a repeat search must be positive")

    @property
    def anchor_length(self) -> int:
        return 1 << (self.min_length // 8).bit_length()

    @property
    def anchor_offsets(self) -> int:
        """The number of possible anchor positions within a window."""
        return self.min_length - self.anchor_length + 1


def remove_repeated_substrings(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs elsewhere in the input.

    All occurrences are removed, including overlapping ones and those within one document. Windows never
    cross documents. Each input row yields ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal
    removed ranges, end exclusive) and ``kept``, which is binary because a span may split a character.
    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each other, null
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    spans_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeat_spans(docs, search), "cuts"
    )
    return (
        join_documents(docs, spans_df, "left")
        .select("doc_id", text_bytes(), "cuts")
        .mapInArrow(_remove_spans_from_batches, RESULT_SCHEMA)
    )


def _find_repeat_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return one row per document that has repeats, with spans that together cover them."""
    texts = repartition_small_input(
        docs.select(*document_key(), text_bytes().alias("text"))
    )
    locations = stored(
        texts.mapInArrow(partial(_find_piece_locations, search), LOCATION_SCHEMA),
        "places",
    )
    locations = stored(_filter_repeated_anchors(locations), "shared-places")

    first_location = F.min(F.struct(*DOCUMENT_KEY, "start", "length", "anchor")).alias(
        "place"
    )
    distinct_pieces = (
        locations.groupBy("piece", "key")
        .agg(first_location, F.count("*").alias("copies"))
        .select("*", "place.*")
    )
    pieces_to_extract = F.collect_list(
        F.struct("piece", "key", "anchor", "copies", "start", "length")
    ).alias("wanted")
    pieces = (
        join_documents(
            docs, distinct_pieces.groupBy(*DOCUMENT_KEY).agg(pieces_to_extract), "inner"
        )
        .select(text_bytes().alias("text"), "wanted")
        .mapInArrow(
            _extract_pieces,
            "piece binary, key long, anchor long, copies long, content binary",
        )
    )
    runs = stored(
        _repeated_runs(stored(pieces, "pieces"), search, search.anchor_offsets),
        "repeated-runs",
    )
    run_locations = lookup(
        locations,
        runs,
        ["piece"],
        "inner",
        spread_by=duplicate_row_salt_expr("doc, start"),
    )
    # Spans starting within one window length overlap, so merging them keeps the list small even for periodic text.
    return (
        run_locations.groupBy(
            *DOCUMENT_KEY, F.expr(f"(start + run_start) div {search.min_length:d}")
        )
        .agg(F.expr("array(min(start + run_start), max(start + run_end)) AS cut"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("cut").alias("cuts"))
    )


def _filter_repeated_anchors(locations: DataFrame) -> DataFrame:
    """Keep locations whose anchor occurs more than once, using a single sort and no table of all anchors.

    Hot keys are already known to repeat, so they can be salted across partitions to avoid skew.
    """
    is_hot = F.xxhash64("key").isin(
        [key_hash for key_hash, _ in find_hot_keys(locations.select("key"))]
    )
    salted = locations.withColumn(
        "salt",
        F.when(
            is_hot, F.expr(f"hash({duplicate_row_salt_expr('doc, start')})")
        ).otherwise(0),
    )
    counted = salted.withColumn(
        "count", F.count("*").over(Window.partitionBy("key", "salt"))
    )
    return counted.filter(is_hot | (F.col("count") > 1)).select(*locations.columns)


def _repeated_runs(
    pieces: DataFrame, search: RepeatSearchConfig, stride: int
) -> DataFrame:
    """Return each piece's byte range covered by repeated windows. All contain the anchor, so it is contiguous."""
    skewed_keys = (
        pieces.groupBy("key")
        .count()
        .filter(F.col("count") > search.max_group)
        .select("key")
    )
    skewed_keys = stored(skewed_keys, "crowded-keys")
    if stride == 1 or skewed_keys.isEmpty():
        runs = _merge_groups(pieces, search)
    else:
        stride = math.ceil(stride / SPLIT_FACTOR)
        skewed_pieces = lookup(
            pieces,
            skewed_keys,
            ["key"],
            "inner",
            spread_by=duplicate_row_salt_expr("piece"),
        )
        parts = stored(
            skewed_pieces.mapInArrow(
                partial(_split_pieces, search, stride), PART_SCHEMA
            ),
            "parts",
        )
        distinct_parts = parts.groupBy("piece", "key", "anchor", "content").agg(
            F.sum("copies").alias("copies")
        )
        part_runs = stored(
            _repeated_runs(stored(distinct_parts, "pieces"), search, stride),
            "repeated-runs",
        )
        parent_runs = lookup(
            parts.select("parent", "shift", "piece"),
            part_runs,
            ["piece"],
            "inner",
            spread_by="parent",
        )
        runs = _merge_groups(
            lookup(
                pieces,
                skewed_keys,
                ["key"],
                "left_anti",
                spread_by=duplicate_row_salt_expr("piece"),
            ),
            search,
        )
        runs = runs.union(
            parent_runs.selectExpr("parent", "shift + run_start", "shift + run_end")
        )
    return runs.groupBy("piece").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end")
    )


def _merge_groups(pieces: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    grouped = (
        pieces.select("piece", "key", "copies", "content")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return grouped.mapInArrow(
        partial(_merge_pieces, search), "piece binary, run_start long, run_end long"
    )


def _find_piece_locations(
    search: RepeatSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], SCAN_BYTES):
            data, offsets = flatten_binary_array(batch["text"][rows])
            for chunk_start in range(
                0, len(data) - search.min_length + 1, 4 * SCAN_BYTES
            ):
                chunk = data[
                    chunk_start : chunk_start + 4 * SCAN_BYTES + search.min_length - 1
                ]
                text_indices, starts, ends, anchors = _find_anchored_runs(
                    chunk, offsets - chunk_start, search
                )
                content = chunk.tobytes()
                keys = [
                    _key(content[anchor : anchor + search.anchor_length])
                    for anchor in anchors.tolist()
                ]
                digests = [
                    xxhash.xxh3_128_digest(content[run])
                    for run in map(slice, starts.tolist(), ends.tolist())
                ]
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][rows].take(text_indices)
                            for name in DOCUMENT_KEY
                        },
                        "start": chunk_start + starts - offsets[text_indices],
                        "length": ends - starts,
                        "anchor": anchors - starts,
                        "key": pa.array(keys, pa.int64()),
                        "piece": pa.array(digests, pa.binary()),
                    }
                )


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, search: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor position of each piece in a chunk of concatenated texts."""
    hashes = data.astype(np.uint32) * HASH_MULTIPLIER
    width = 1
    while width < search.anchor_length:
        hashes = (hashes[:-width] * HASH_MULTIPLIER + hashes[width:]) * HASH_MULTIPLIER
        hashes ^= hashes >> 15
        width *= 2
    # Pack the position into the low bits so ties go to the leftmost anchor, consistently across identical windows.
    minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width < search.anchor_offsets:
        step = min(width, search.anchor_offsets - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    is_start = run_start_mask(minimizers)
    is_start[offsets[(offsets >= 0) & (offsets < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(is_start)) + search.min_length - 1,
        offsets[text_indices + 1],
    )
    is_valid = ends - starts >= search.min_length
    return (
        text_indices[is_valid],
        starts[is_valid],
        ends[is_valid],
        minimizers[starts[is_valid]] & 0x7FFFFFFF,
    )


def _key(content: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(content, seed) >> 1


def _extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            texts, piece_lists = batch["text"][rows].to_pylist(), batch["wanted"][rows]
            pieces = pa.RecordBatch.from_struct_array(piece_lists.flatten())
            text_indices = np.repeat(
                np.arange(len(texts)), piece_lists.value_lengths().to_numpy()
            ).tolist()
            locations = zip(
                text_indices,
                pieces["start"].to_pylist(),
                pieces["length"].to_pylist(),
                strict=True,
            )
            contents = pa.array(
                [texts[i][start : start + length] for i, start, length in locations],
                pa.binary(),
            )
            yield pieces.drop_columns(["start", "length"]).append_column(
                "content", contents
            )


def _split_pieces(
    search: RepeatSearchConfig, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split pieces by bucketing the anchor's offset in the window, keying each part by the bytes its bucket shares."""
    for batch in batches:
        for rows in slice_by_bytes(batch["content"]):
            parts = []
            for piece in batch[rows].to_pylist():
                content = piece["content"]
                anchor = piece["anchor"]
                last_window = len(content) - search.min_length
                for min_offset in range(
                    (anchor - last_window) // stride * stride, anchor + 1, stride
                ):
                    first = anchor - min(min_offset + stride, search.anchor_offsets) + 1
                    last = anchor - min_offset
                    shift = max(first, 0)
                    part = content[shift : last + search.min_length]
                    parts.append(
                        {
                            "parent": piece["piece"],
                            "shift": shift,
                            "piece": xxhash.xxh3_128_digest(part),
                            "key": _key(
                                content[last : first + search.min_length], min_offset
                            ),
                            "anchor": anchor - shift,
                            "copies": piece["copies"],
                            "content": part,
                        }
                    )
            yield pa.RecordBatch.from_pylist(parts)


def _merge_pieces(
    search: RepeatSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(
        _drop_singleton_keys(batches), "key", search.pieces_per_merge
    ):
        # Shard round-robin so that the long common prefixes of a key's pieces are handled by the merge.
        shards = [
            np.arange(shard, len(batch), search.n_shards)
            for shard in range(min(search.n_shards, len(batch)))
        ]
        batch = batch.take(np.concatenate(shards))
        data, offsets = flatten_binary_array(batch["content"])
        text = np.insert(data.astype(np.uint16) + 1, offsets[1:], bwt.END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        shard_starts = offsets[np.cumsum([0, *map(len, shards[:-1])])]
        transforms, suffix_arrays = zip(
            *map(bwt.transform, np.split(text, shard_starts[1:])), strict=True
        )
        merged = bwt.merge(transforms, search.min_length)
        positions = np.concatenate(
            [
                suffixes + start
                for suffixes, start in zip(suffix_arrays, shard_starts, strict=True)
            ]
        )[merged.interleave]

        # Each LCP interval of at least min_length is one distinct window, which repeats if its count exceeds one.
        piece_by_position = np.repeat(np.arange(len(batch)), np.diff(offsets))
        intervals = np.cumsum(merged.common_prefix < search.min_length)
        occurrences = np.bincount(
            intervals, batch["copies"].to_numpy()[piece_by_position[positions]]
        )
        is_repeated = np.empty(len(text), bool)
        is_repeated[positions] = (occurrences > 1)[intervals]
        window_starts = np.flatnonzero(
            is_repeated
            & (
                np.arange(len(text)) + search.min_length
                < offsets[1:][piece_by_position]
            )
        )
        group_starts = np.flatnonzero(run_start_mask(piece_by_position[window_starts]))
        piece_indices = piece_by_position[window_starts[group_starts]]
        yield pa.record_batch(
            {
                "piece": batch["piece"].take(piece_indices),
                "run_start": window_starts[group_starts] - offsets[piece_indices],
                "run_end": np.maximum.reduceat(window_starts, group_starts)
                + search.min_length
                - offsets[piece_indices],
            }
        )


def _drop_singleton_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop parts whose key occurs only once after splitting."""
    for batch in rebatch_by_key(batches, "key", 4096):
        group_ids = np.cumsum(run_start_mask(batch["key"].to_numpy()))
        yield batch.filter(
            np.bincount(group_ids, batch["copies"].to_numpy())[group_ids] > 1
        )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for rows in slice_by_bytes(batch[1]):
            ids, texts, raw_spans = batch[rows].columns
            spans = [
                _merge_spans(doc_spans or []) for doc_spans in raw_spans.to_pylist()
            ]
            deduplicated = pa.array(
                map(_remove_spans, texts.to_pylist(), spans), pa.binary()
            )
            n_bytes, n_remaining = (
                np.diff(flatten_binary_array(values)[1])
                for values in (texts, deduplicated)
            )
            columns = [
                ids.cast(pa.int64()),
                n_bytes,
                n_bytes - n_remaining,
                pa.array(spans, span_type),
                deduplicated,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
            )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
