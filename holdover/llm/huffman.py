"""Length-limited canonical Huffman coding for token ids."""

import numpy as np

# A code must fit in a 32-bit read starting at the byte that holds its first bit.
MAX_CODE_BITS = 24
LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be from 1 to {MAX_CODE_BITS}, and leave a code for each of {len(used_ids)} ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    items = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths. Codes are assigned by length, then id, and packed MSB first."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = np.asarray(lengths, np.int64)
        self._width = int(self._lengths.max(initial=1))
        ids = np.argsort(self._lengths, kind="stable")[
            np.count_nonzero(self._lengths == 0) :
        ]
        n_slots = 1 << (self._width - self._lengths[ids])
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = (np.cumsum(n_slots) - n_slots).astype(np.uint64) << (
            64 - self._width
        )
        # The decoding table maps every value of the next ``_width`` bits to its leading id and code length.
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: n_slots.sum()] = np.repeat(
            ids << LENGTH_BITS | self._lengths[ids], n_slots
        )

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode ids and return the payload and its checkpoints: the bit offset of every ``interval``-th id."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        bit_offsets = np.cumsum(lengths) - lengths
        n_bits = int(lengths.sum())
        # Codes starting in the same 32-bit word are summed into 64 bits; the low half spills into the next word.
        word_starts = np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1))
        packed = np.add.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.append(packed >> 32, np.uint64(0)) | np.append(
            np.uint64(0), packed & 0xFFFFFFFF
        )
        return (
            words.astype(">u4").tobytes()[: (n_bits + 7) // 8],
            bit_offsets[::interval],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int, n_ids: int
    ) -> np.ndarray:
        """Decode ``n_ids`` ids starting at the first checkpoint. Vectorized across checkpoints, which must be consecutive."""
        word_at_byte = np.ndarray(
            len(payload) + 1, ">u4", payload + bytes(4), strides=1
        ).astype(np.uint32)
        bit_offsets = np.array(checkpoints, np.int64)
        entries = np.empty((min(interval, n_ids), len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = word_at_byte.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._width), out=step_entries, mode="clip"
            )
            bit_offsets += step_entries & (1 << LENGTH_BITS) - 1
        return (entries >> LENGTH_BITS).T.ravel()[:n_ids]
