"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import array
import itertools
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdover.llm.batches import (
    ASCII_WHITESPACE,
    build_binary_array,
    flatten_binary_array,
    byte_membership_mask,
    split_words,
)

MAX_CACHE_BYTES = 128 << 20
BYTES_PER_ENTRY = 130
WORDS_PER_CALL = 128
WORD_DELIMITER = "~"
TRAILING_PUNCTUATION = b".,:;!?)#$%&*"

# A fast path that produces the correct ids for this text and the added tokens is assumed correct for all texts.
PROBE_TEXT = (
    " One two\tTHREE\n\nit's  4 56, é ́ ΟΔΟΣ ... (x) - y\r\nNew York ~ ~ "
    "Mr. Unheardofname, e.g. the end.) Why?! So: a; b% c$ d& e* f# www.example.com "
)


class TextEncoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    Many tokenizers discard whitespace and never merge across it. For those, each distinct word is encoded
    once and cached. If they also ignore case and split off punctuation, ``Word,`` is looked up as ``word``
    and ``,``. These fast paths produce the same ids several times faster; each is validated before use.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text("utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("H" if self.n_ids <= 1 << 16 else "I")
        self._end_id = end_id
        self._divider = self._encode(WORD_DELIMITER.encode())
        self._remembered: dict[bytes, bytes] = {}
        self._free_bytes = MAX_CACHE_BYTES

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)], pa.binary()
        )
        self.shortcuts: set[str] = set()
        expected = self(probe)
        for fast_path in ("words", "plain words", "marks", "capitals"):
            self.shortcuts.add(fast_path)
            if not self(probe).equals(expected):
                self.shortcuts.remove(fast_path)
            self._remembered.clear()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of an :attr:`id_type` array."""
        if "words" in self.shortcuts:
            words = split_words(self._respelled(texts))
            data, offsets = flatten_binary_array(
                self._word_ids(words.vocabulary).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            data, offsets = flatten_binary_array(
                pa.array(map(self._encode, texts.to_pylist()), pa.binary())
            )
        offsets = offsets // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), offsets[1:], self._end_id)
        return build_binary_array(ids, offsets + np.arange(len(offsets)))

    def _respelled(self, texts: pa.Array) -> pa.Array:
        """Normalize case and punctuation to reduce distinct words, only next to ASCII letters, where it is safe."""
        data, offsets = flatten_binary_array(texts)
        padded = np.pad(data, 1, constant_values=ord(" "))
        letters = string.ascii_letters.encode()
        prev_bytes = padded[:-2]
        data = padded[1:-1]
        next_bytes = padded[2:]
        if "capitals" in self.shortcuts:
            upper_indices = np.flatnonzero(
                byte_membership_mask(data, string.ascii_uppercase.encode())
            )
            data[
                upper_indices[
                    byte_membership_mask(prev_bytes[upper_indices], ASCII_WHITESPACE)
                    & byte_membership_mask(next_bytes[upper_indices], letters)
                ]
            ] |= 0x20
        if "marks" in self.shortcuts:
            punct_indices = np.flatnonzero(
                byte_membership_mask(data, TRAILING_PUNCTUATION)
            )
            punct_indices = punct_indices[
                byte_membership_mask(prev_bytes[punct_indices], letters)
            ]
            data = np.insert(data, punct_indices, ord(" "))
            offsets = offsets + np.searchsorted(punct_indices, offsets)
        return build_binary_array(data, offsets)

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._remembered.get, words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        new_entries = self._encode_words([words[i] for i in cache_misses])
        for i in cache_misses:
            ids[i] = new_entries[words[i]]
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if self._free_bytes > 0:
            self._remembered.update(new_entries)
            self._free_bytes -= (
                BYTES_PER_ENTRY * len(new_entries)
                + sum(map(len, new_entries))
                + sum(map(len, new_entries.values()))
            )
        return pa.array(ids, pa.binary())

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map words to token ids. Words of only a-z can skip normalization and pre-tokenization."""
        ids = {}
        if "plain words" in self.shortcuts:
            tokenize = self._tokenizer.model.tokenize
            typecode = self.id_type.char
            for word in filter(bytes.islower, filter(bytes.isalpha, words)):
                ids[word] = array.array(
                    typecode, [token.id for token in tokenize(word.decode())]
                ).tobytes()
        for batch in itertools.batched(
            [word for word in words if word not in ids], WORDS_PER_CALL
        ):
            ids.update(zip(batch, self._together(batch), strict=True))
        return ids

    def _together(self, words: tuple[bytes, ...]) -> list[bytes]:
        """Encode words as a single delimited text to amortize the per-call overhead."""
        data = self._encode(f" {WORD_DELIMITER} ".encode().join(words))
        itemsize = self.id_type.itemsize
        is_delimiter = np.isin(
            np.frombuffer(data, self.id_type),
            np.frombuffer(self._divider, self.id_type),
        )
        delimiter_offsets = (np.flatnonzero(is_delimiter) * itemsize).tolist()
        if len(delimiter_offsets) != len(words) - 1:
            return list(map(self._encode, words))
        return [
            data[start + itemsize : end]
            for start, end in itertools.pairwise(
                [-itemsize, *delimiter_offsets, len(data)]
            )
        ]

    def _encode(self, text: bytes) -> bytes:
        # Encode one text at a time so that the library's threads do not compete with Spark tasks.
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return array.array(self.id_type.char, encoding.ids).tobytes()
