"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in
Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), the pass in which two
adjacent suffixes diverge gives their longest common prefix (LCP) length, and resolved blocks are skipped.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from holdover.llm.batches import run_start_mask

# Symbols are byte values plus one. END_SYMBOL terminates each string and matches nothing, not even itself.
END_SYMBOL = 0
SYMBOL_BITS = 9
PACKED_SYMBOLS = 7


class MergedBWT(NamedTuple):
    """The rows of several BWTs, merged in suffix order.

    ``interleave`` holds row indices into the concatenated BWTs, and ``common_prefix`` is the LCP
    array: the number of leading symbols that each suffix shares with the previous one.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard of strings terminated by ``END_SYMBOL``."""
    suffix_array = _build_suffix_array(text)
    return text[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Merge BWTs by the first ``depth`` symbols of their suffixes, without reading the original texts.

    Suffixes still tied at that depth stay in shard order, with their LCP capped at ``depth``.
    """
    blocks = _InterleaveBlocks(bwts, depth)
    for lcp in range(1, depth):
        if not blocks.refine(lcp):
            break
    # Each shard's rows are already sorted, so this only merges one sorted run per shard.
    return MergedBWT(
        np.argsort(blocks.start[blocks.of_row], kind="stable"), blocks.common_prefix
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    n = len(text)
    padded = np.concatenate([text + 1, np.zeros(PACKED_SYMBOLS, np.int64)])
    keys = np.zeros(n, np.int64)
    for offset in range(PACKED_SYMBOLS):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + n]
    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int64)
    slots = suffixes = np.arange(n)
    prefix_length = PACKED_SYMBOLS
    while len(slots):
        order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _InterleaveBlocks:
    """Partition refinement state for an interleave: blocks of rows whose suffixes are tied so far.

    When a block splits, its largest part keeps the block id. Only the rows of the other parts are
    processed in the next pass, so the cost scales with the splits rather than the length of the repeats.
    """

    def __init__(self, bwts: Sequence[np.ndarray], depth: int):
        self.symbols = np.concatenate(bwts)
        n = len(self.symbols)
        offsets = np.cumsum([0, *map(len, bwts[:-1])])
        inverse_lf = np.concatenate(
            [
                np.argsort(bwt, kind="stable") + offset
                for bwt, offset in zip(bwts, offsets, strict=True)
            ]
        )
        # Last-to-first (LF) mapping: the row of the suffix that is one symbol longer.
        self.longer = np.empty(n, np.int64)
        self.longer[inverse_lf] = np.arange(n)

        self.of_row, self.start, self.size = (np.empty(n, np.int64) for _ in range(3))
        self.is_behind = np.empty(n, bool)
        self.n_blocks = 0
        self.common_prefix = np.full(n, depth, np.int32)

        first_symbols = self.symbols[inverse_lf]
        rows = np.argsort(first_symbols, kind="stable")
        starts = np.flatnonzero(
            run_start_mask(first_symbols[rows]) | (first_symbols[rows] == END_SYMBOL)
        )
        self.common_prefix[starts] = 0
        self._open(
            rows, starts, _segment_lengths(starts, n), np.zeros(len(starts), bool)
        )

    def refine(self, lcp: int) -> bool:
        """Split blocks between suffixes whose LCP is exactly ``lcp``. Return False once nothing is left to split."""
        symbols = self.symbols[self.moved_rows]
        order = np.argsort(symbols, kind="stable")[
            len(symbols) - np.count_nonzero(symbols) :
        ]
        if not len(order):
            return False
        rows = self.longer[self.moved_rows[order]]
        sources = self.moved_blocks[order]
        targets = self.of_row[rows]

        # Split each target block into parts according to the source block its rows were mapped from.
        is_target_start = run_start_mask(targets)
        part_offsets = np.flatnonzero(is_target_start | run_start_mask(sources))
        part_sizes = _segment_lengths(part_offsets, len(rows))
        part_ids = np.arange(len(part_offsets))
        is_first_part = is_target_start[part_offsets]
        first_parts = np.flatnonzero(is_first_part)
        target_idx = np.cumsum(is_first_part) - 1
        target_offsets = part_offsets[first_parts]
        blocks = targets[target_offsets]
        n_unvisited = self.size[blocks] - _segment_lengths(target_offsets, len(rows))

        # Unvisited rows keep the block id; if there are none, the largest part keeps it.
        largest = np.zeros(len(blocks), np.int64)
        np.maximum.at(largest, target_idx, part_sizes << 32 | part_ids)
        largest &= 0xFFFFFFFF
        retained = np.where(n_unvisited, -1, largest)[target_idx]
        is_moved = part_ids != retained
        moved = np.flatnonzero(is_moved)
        retained = retained[moved]
        target_idx = target_idx[moved]
        offsets = part_offsets[moved]
        sizes = part_sizes[moved]
        is_behind = np.where(
            retained < 0, self.is_behind[sources[offsets]], moved > retained
        )
        starts = (
            (self.start[blocks] - target_offsets)[target_idx]
            + offsets
            + is_behind * n_unvisited[target_idx]
        )
        sizes_ahead = sizes * ~is_behind

        self.common_prefix[starts + sizes_ahead] = lcp
        np.add.at(self.start, blocks[target_idx], sizes_ahead)
        self.size[blocks] = np.where(n_unvisited, n_unvisited, part_sizes[largest])
        self._open(
            rows[np.flatnonzero(np.repeat(is_moved, part_sizes))],
            starts,
            sizes,
            is_behind,
        )
        return True

    def _open(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_behind: np.ndarray,
    ) -> None:
        new_blocks = slice(self.n_blocks, self.n_blocks + len(starts))
        self.start[new_blocks], self.size[new_blocks], self.is_behind[new_blocks] = (
            starts,
            sizes,
            is_behind,
        )
        self.n_blocks = new_blocks.stop
        self.moved_rows, self.moved_blocks = rows, np.repeat(
            np.arange(new_blocks.start, new_blocks.stop), sizes
        )
        self.of_row[rows] = self.moved_blocks


def _segment_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts
