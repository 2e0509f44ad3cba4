"""Store a corpus as a single stream of Huffman-coded token ids, in independently decodable blocks.

A folder contains ``blocks/``, with one Parquet file per shard of the stream, and ``manifest.json``, which
is written last. The manifest stores the code lengths, which define the canonical Huffman code, and the start
offset of each shard. A block contains whole documents: their ids and lengths, the encoded ``payload``, and
``checkpoints``, bit offsets at a fixed token interval from which decoding can start.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_texts,
    slice_by_bytes,
)
from holdover.llm.corpus import (
    nested_literal,
    broadcast_model,
    stored,
    repartition_small_input,
)
from holdover.llm.huffman import HuffmanCode, compute_code_lengths
from holdover.llm.tokenizing import TextEncoder
from holdover.storage.filesystem import FileSystem, escape_glob
from holdover.storage.workspace import scratch_work

BLOCK_SCHEMA = """shard int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    checkpoints array<long>, payload binary"""

# Larger slices have a lower proportion of distinct words, so they need fewer lookups overall.
ENCODING_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Maximum code length in bits, tokens per checkpoint, and approximate tokens per block and per file."""

    max_code_bits: int = 18
    checkpoint_tokens: int = 256
    block_tokens: int = 1 << 18
    shard_tokens: int = 1 << 23


class TokenFiles:
    """Reader for the completed output of :func:`write_token_files`. Returns ids as little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._manifest = FileSystem(spark, folder).read_json(f"{folder}/manifest.json")
        if self._manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished token files")

    def blocks(self) -> DataFrame:
        """Return the encoded blocks, with each block's global token offset in ``start``."""
        shard_start = nested_literal(self._manifest["shard_starts"], "array<long>")[
            F.col("shard")
        ]
        return _read_blocks(self._spark, self.folder).withColumn(
            "start", shard_start + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``."""
        decode = partial(_decode_documents, *self._coding())
        return self.blocks().mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the tokens in ``[start, end)``, as one row of ``start`` and ``ids`` per overlapping block."""
        # Unlike ``start``, ``shard`` is a stored column, so predicate pushdown skips the blocks of other shards.
        first_shard, last_shard = (
            bisect.bisect_right(self._manifest["shard_starts"], offset) - 1
            for offset in (start, end - 1)
        )
        candidate_blocks = self.blocks().filter(
            F.col("shard").between(first_shard, last_shard)
        )
        overlapping_blocks = candidate_blocks.filter(
            f"greatest(start, {start:d}L) < least(start + n_tokens, {end:d}L)"
        )
        return overlapping_blocks.mapInArrow(
            partial(_decode_range, *self._coding(), start, end),
            "start long, ids binary",
        )

    def _coding(self) -> tuple[np.ndarray, int]:
        return (
            np.array(self._manifest["code_lengths"], np.uint8),
            self._manifest["checkpoint_tokens"],
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Write the token ids of all documents, in ascending ``doc_id`` order, to a folder that does not exist yet.

    The corpus is tokenized once, and the Huffman code is built from its token counts. A null or empty text
    encodes to just the end id, and a very long text produces an oversized block. Null ids sort last. Rows
    with duplicate ids are all written, ordered by a hash of their tokens. Other columns are ignored, and
    empty input produces an empty stream.
    """
    spark = docs.sparkSession
    with scratch_work(spark):
        tokenized = _tokenize(docs, encoder)
        counts = _collect_token_counts(tokenized, encoder)
        lengths = compute_code_lengths(counts, layout.max_code_bits)
        encode = partial(_encode_blocks, lengths, encoder.id_type, layout)
        blocks = _partition_into_shards(
            tokenized, int(counts.sum()), layout
        ).mapInArrow(encode, BLOCK_SCHEMA)
        blocks.write.option("parquet.enable.dictionary", "false").parquet(
            f"{folder}/blocks"
        )

    shard_sizes = dict(
        _read_blocks(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    ordered_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))
    )
    manifest = {
        "checkpoint_tokens": layout.checkpoint_tokens,
        "shard_starts": list(itertools.accumulate(ordered_sizes, initial=0)),
        "code_lengths": lengths.tolist(),
    }
    FileSystem(spark, folder).write_json(f"{folder}/manifest.json", manifest)
    return TokenFiles(spark, folder)


def _tokenize(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    ids = map_texts(
        lambda texts: broadcast_encoder.value(texts), "binary", ENCODING_SLICE_BYTES
    ).alias("ids")
    tokenized = stored(
        repartition_small_input(docs).select(F.col("doc_id").cast("long"), ids),
        "token-ids",
    )
    broadcast_encoder.unpersist()
    return tokenized


def _collect_token_counts(tokenized: DataFrame, encoder: TextEncoder) -> np.ndarray:
    counts = np.zeros(encoder.n_ids, np.int64)
    partial_counts = tokenized.select("ids").mapInArrow(
        partial(_count_ids, encoder.id_type, encoder.n_ids), "id long, n long"
    )
    for token_id, count in partial_counts.groupBy("id").sum("n").collect():
        counts[token_id] = count
    return counts


def _partition_into_shards(
    tokenized: DataFrame, n_tokens: int, layout: TokenFileLayout
) -> DataFrame:
    """Range-partition and sort the documents, with one ``shard`` per partition."""
    min_shards = min(
        tokenized.sparkSession.sparkContext.defaultParallelism,
        n_tokens // layout.block_tokens + 1,
    )
    n_shards = max(min_shards, math.ceil(n_tokens / layout.shard_tokens))
    # ``serial`` is only a tiebreaker that lets range partitioning split otherwise identical rows.
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "serial"]
    ordered = tokenized.withColumns(
        {"digest": F.xxhash64("ids"), "serial": F.monotonically_increasing_id()}
    )
    ordered = ordered.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "ids")


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(escape_glob(f"{folder}/blocks"))


def _count_ids(
    id_type: np.dtype, n_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in batches:
        for rows in slice_by_bytes(batch["ids"]):
            counts += np.bincount(
                flatten_binary_array(batch["ids"][rows])[0].view(id_type),
                minlength=n_ids,
            )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _encode_blocks(
    lengths: np.ndarray,
    id_type: np.dtype,
    layout: TokenFileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code, offset = HuffmanCode(lengths), 0
    for batch in batches:
        for rows in slice_by_bytes(
            batch["ids"], layout.block_tokens * id_type.itemsize
        ):
            data, offsets = flatten_binary_array(batch["ids"][rows])
            ids = data.view(id_type).astype(np.intp)
            payload, checkpoints = code.encode(ids, layout.checkpoint_tokens)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(offsets) - 1], batch["doc_id"][rows]
                    ),
                    "doc_lengths": [np.diff(offsets) // id_type.itemsize],
                    "checkpoints": [checkpoints],
                    "payload": [payload],
                }
            )
            offset += len(ids)


def _decode_documents(
    lengths: np.ndarray, interval: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = HuffmanCode(lengths)
    for block in _iter_blocks(batches):
        doc_lengths = block["doc_lengths"].values.to_numpy()
        offsets = np.append(0, np.cumsum(doc_lengths))
        ids = code.decode(
            block["payload"].as_py(),
            block["checkpoints"].values.to_numpy(),
            interval,
            offsets[-1],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "start": block["start"].as_py() + offsets[:-1],
                "n_tokens": doc_lengths,
                "ids": build_binary_array(ids.astype("<u4", copy=False), offsets),
            }
        )


def _decode_range(
    lengths: np.ndarray,
    interval: int,
    start: int,
    end: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code = HuffmanCode(lengths)
    for block in _iter_blocks(batches):
        block_start = block["start"].as_py()
        local_start = max(start - block_start, 0)
        local_end = min(end - block_start, block["n_tokens"].as_py())
        checkpoints = block["checkpoints"].values.to_numpy()[
            local_start // interval : math.ceil(local_end / interval)
        ]
        n_skipped = local_start % interval
        ids = code.decode(
            block["payload"].as_py(),
            checkpoints,
            interval,
            n_skipped + local_end - local_start,
        )[n_skipped:]
        yield pa.record_batch(
            {"start": [block_start + local_start], "ids": [ids.astype("<u4").tobytes()]}
        )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return itertools.chain.from_iterable(batch.to_struct_array() for batch in batches)
