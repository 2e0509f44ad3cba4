"""Near-duplicate detection using SimHash, with pigeonring filtering of candidate pairs.

The 64 bits are split into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there
is a starting segment from which every chain of ``n`` consecutive segments has at most ``n * d / (d + 1)``
differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).
The first segments of a chain form the shuffle keys, and the later ones prune pairs within a bucket
before the full Hamming distance is computed. No matching pair is missed, regardless of input size.

A large set of near-duplicates creates skewed buckets whose fingerprints nearly all belong to one component. In
those buckets, sorted neighbours are compared first, so pairs within the largest component can then be skipped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.llm.batches import map_texts, rebatch_by_key
from holdover.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
    build_star_edges,
)
from holdover.llm.corpus import (
    DOCUMENT_KEY,
    nested_literal,
    materialize_with_cleanup,
    document_key,
    stored,
    temp_column_name,
    repartition_small_input,
)
from holdover.operators.joins import duplicate_row_salt_expr, lookup

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
ROWS_PER_COMPARISON = 1 << 14


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``shingle_words`` and ``max_distance`` determine the result; the rest only tune task sizes.

    Bucket keys are made long enough that a bucket holds about ``bucket_rows`` unrelated fingerprints.
    A bucket that still exceeds ``tile_rows`` is split into tiles, which are compared across many tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_rows: int = 256
    tile_rows: int = 1024

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bucket_rows, self.tile_rows) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"sizes must be positive, and max_distance from 0 to {FINGERPRINT_BITS - 1}"
            )

    @property
    def n_segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive ring segments, beginning at segment ``start``."""
        ring_size = self.n_segments
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if (bit * ring_size // FINGERPRINT_BITS - start) % ring_size < length
        )

    def key_masks(self, n_fingerprints: int) -> list[tuple[int, int]]:
        """Return (start segment, bitmask) pairs for the bucket keys. Matching fingerprints agree on at least one mask.

        A chain with at most ``b`` differing bits agrees on one of any ``b + 1`` parts, so each segment extends the key.
        """
        masks = [(start, self.chain(start, 1)) for start in range(self.n_segments)]
        for length in range(2, self.n_segments + 1):
            n_parts = self.budget(length) + 1
            keys_long_enough = (
                n_fingerprints >> min(mask.bit_count() for _, mask in masks)
                < self.bucket_rows
            )
            # Each step adds about half a segment to the keys. The gain in selectivity must outweigh the extra keys.
            if (
                keys_long_enough
                or 2 ** (FINGERPRINT_BITS // self.n_segments // 2) <= n_parts
            ):
                break
            masks = [
                (start, mask | part)
                for start, mask in masks
                for part in _split_mask(self.chain(start, length) & ~mask, n_parts)
            ]
        return masks


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text`` as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle, and one with no words has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ``doc_id`` in its component).

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    Rows with a null id are also matched, but ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints, clustered = _fingerprint_and_cluster(docs, settings)
    component_ids = clustered.groupBy("root").agg(
        F.min("leader")["doc_id"].alias("component_id")
    )
    fingerprint_components = lookup(
        clustered.drop("leader"), component_ids, ["root"], spread_by="fingerprint"
    )
    doc_components = lookup(
        fingerprints,
        fingerprint_components,
        ["fingerprint"],
        spread_by=duplicate_row_salt_expr("doc_id"),
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` (nulls last) in each near-duplicate group, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    key_cols = [temp_column_name() for _ in DOCUMENT_KEY]
    representatives = (
        _fingerprint_and_cluster(docs, settings)[1]
        .groupBy("root")
        .agg(F.min("leader").alias("leader"))
    )
    # Deduplication and the join share one shuffle, which a heavily duplicated row cannot skew.
    deduplicated = docs.withColumns(
        dict(zip(key_cols, document_key(), strict=True))
    ).dropDuplicates(key_cols)
    return deduplicated.join(
        representatives.select("leader.key.*").toDF(*key_cols), key_cols
    ).drop(*key_cols)


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component. ``fingerprint`` values must be unique."""
    masks = [
        {"first": start, "mask": _to_signed_int64(mask)}
        for start, mask in settings.key_masks(fingerprints.count())
    ]
    entries = fingerprints.select(
        "fingerprint",
        F.inline(nested_literal(masks, "array<struct<first: int, mask: long>>")),
    )
    entries = entries.selectExpr(
        "fingerprint", "first", "xxhash64(first, mask, fingerprint & mask) AS bucket"
    )
    skewed_buckets = stored(
        entries.groupBy("bucket").count().filter(F.col("count") > settings.tile_rows),
        "crowded-buckets",
    )
    if skewed_buckets.isEmpty():
        edges = _find_edges(entries.withColumnRenamed("bucket", "tile"), settings)
        return _with_roots(fingerprints, connected_components(edges))

    entries = lookup(entries, skewed_buckets, ["bucket"], spread_by="fingerprint")
    small_bucket_tiles = entries.filter("count IS NULL").selectExpr(
        "fingerprint", "first", "bucket AS tile"
    )
    skewed_entries = stored(
        entries.filter("count IS NOT NULL").drop("count"), "crowded-entries"
    )
    star_edges = connected_components(
        _find_edges(
            small_bucket_tiles.union(
                tile_sorted_neighbours(skewed_entries, settings.tile_rows)
            ),
            settings,
        )
    )
    unresolved_tiles = tile_unresolved_pairs(
        _with_roots(skewed_entries, star_edges), settings.tile_rows
    )
    return _with_roots(
        fingerprints,
        connected_components(star_edges.union(_find_edges(unresolved_tiles, settings))),
    )


def tile_sorted_neighbours(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each entry to a ``tile`` with its sorted neighbours. Buckets sort by different bit rotations, so tiles overlap."""
    rotation_sql = "shiftleft(fingerprint, int(bucket & 63)) | shiftrightunsigned(fingerprint, int(64 - (bucket & 63)))"
    sort_keys = ["bucket", F.expr(rotation_sql)]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tile_sql = (
        f"xxhash64(bucket, monotonically_increasing_id() div {tile_rows:d}) AS tile"
    )
    return sorted_entries.selectExpr("fingerprint", "first", tile_sql)


def tile_unresolved_pairs(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles so every pair in a bucket shares a ``tile``, unless both have the bucket's most common ``root``.

    The largest component and the remaining entries are split into separate blocks. Each tile pairs a
    block of the remaining entries with any block of the same bucket.
    """
    largest_component = F.max(F.struct("count", "root"))
    n_rows = F.sum("count")
    block_counts = entries.groupBy("bucket", "root").count().groupBy("bucket")
    block_counts = block_counts.agg(
        largest_component["root"].alias("main_root"),
        F.ceil(largest_component["count"] / tile_rows).alias("n_main"),
        F.ceil((n_rows - largest_component["count"]) / tile_rows).alias("n_rest"),
    )
    return (
        lookup(
            entries,
            stored(block_counts.filter("n_rest > 0"), "slicing"),
            ["bucket"],
            "inner",
            spread_by="fingerprint",
        )
        .withColumn("draw", F.xxhash64("fingerprint"))
        .withColumn(
            "own",
            F.expr(
                "if(root = main_root, n_rest + pmod(draw, n_main), pmod(draw, n_rest))"
            ),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, if(root = main_root, n_rest, n_rest + n_main) - 1))"
            ),
        )
        .selectExpr(
            "fingerprint",
            "first",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        )
    )


def _find_edges(tiles: DataFrame, settings: SimHashConfig) -> DataFrame:
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_edges, settings), EDGE_SCHEMA)
    )


def _with_roots(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = df.join(
        star_edges.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _fingerprint_and_cluster(
    docs: DataFrame, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct fingerprints with their representative row and component root."""
    fingerprints = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id",
        F.struct(*document_key()).alias("key"),
        fingerprint(settings.shingle_words).alias("fingerprint"),
    )
    fingerprints = stored(fingerprints, "fingerprints")
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("leader")

    def build_clusters() -> DataFrame:
        return cluster_fingerprints(
            stored(
                fingerprints.groupBy("fingerprint").agg(representative),
                "distinct-fingerprints",
            ),
            settings,
        )

    return fingerprints, materialize_with_cleanup(
        docs.sparkSession, build_clusters, "fingerprint-groups"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros((len(texts), FINGERPRINT_BITS // 8), np.uint8)
    digest = xxhash.xxh64_intdigest
    for row, text in enumerate(texts.to_pylist()):
        if words := text.lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words)))),
                strict=False,
            )
            hashes = np.fromiter(
                (digest(shingle, SHINGLE_SEED) for shingle in map(b" ".join, shingles)),
                np.uint64,
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            fingerprints[row] = np.packbits(bit_counts > len(hashes) // 2)
    return pa.array(fingerprints.view(np.int64).ravel())


def _find_tile_edges(
    settings: SimHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find matching pairs within each tile, and emit only the edges needed to preserve their connected components."""
    segments = range(settings.n_segments)
    chains = [
        (
            np.array([settings.chain(start, length) for start in segments], np.uint64),
            settings.budget(length),
        )
        for length in segments[2:]
    ]
    for batch in rebatch_by_key(batches, "tile", ROWS_PER_COMPARISON):
        tiles, start_segments, signed_fingerprints = (
            batch[name].to_numpy() for name in ("tile", "first", "fingerprint")
        )
        nodes, node_indices = np.unique(signed_fingerprints, return_inverse=True)
        fingerprints = signed_fingerprints.view(np.uint64)
        labels = np.arange(len(nodes))
        rows = np.arange(len(batch))
        n_following = np.searchsorted(tiles, tiles, "right") - rows - 1
        for offset in range(1, n_following.max() + 1):
            candidates = rows = rows[n_following[rows] >= offset]
            diff_bits = fingerprints[candidates] ^ fingerprints[candidates + offset]
            for masks, budget in chains:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[start_segments[candidates]])
                    <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= settings.max_distance]
            labels = union_components(
                labels, node_indices[matches], node_indices[matches + offset]
            )
        yield build_star_edges(nodes, labels)


def _split_mask(mask: int, n_parts: int) -> list[int]:
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [sum(bits[part::n_parts]) for part in range(n_parts)]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
