"""Test Huffman code lengths against exhaustive search, and token files against direct tokenizer output."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdover.llm import queries
from holdover.llm.huffman import HuffmanCode, compute_code_lengths
from holdover.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from holdover.llm.tokenizing import TextEncoder
from tests.llm.support import documents, make_edge_case_rows, prose, sample_documents
from tests.support.frames import assert_rows_equal, collect_tuples

EDGE_CASE_FRAGMENTS = [
    "a",
    "Z",
    "é",
    "e\u0301",
    "\u0301",
    "Σ",
    "İ",
    "'s",
    "'",
    "7",
    "~",
    ".",
    "😀",
    "\0",
    "<|endoftext|>",
]
NORMALIZATION_FRAGMENTS = [
    "The",
    "J",
    "\u030c",
    "\u0338",
    ",",
    "!",
    ")",
    "»",
    "<|ENDOFTEXT|>",
]
WHITESPACE_CHARS = [" ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + NORMALIZATION_FRAGMENTS + WHITESPACE_CHARS)
).map("".join)


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file(), 2)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@given(st.lists(st.integers(1, 300), min_size=1, max_size=7), st.integers(3, 5))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        np.dot(sorted(counts, reverse=True), candidate)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    unused_symbol_length, *lengths = compute_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert (
        unused_symbol_length == 0
        and max(lengths) <= max_bits
        and sum(0.5**n for n in lengths) <= 1
    )
    assert np.dot(counts, lengths) == min_cost


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([2, 1, 3, 3])).encode(np.arange(4), 2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b10_0_110_11, 0b1_0000000]),
        [0, 3],
    )


@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=200),
    st.integers(1, 40),
    st.sampled_from([5, 11, 18]),
)
def test_round_trip(ids, interval, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(30), max_bits))
    assert (
        code.decode(*code.encode(np.array(ids), interval), interval, len(ids)).tolist()
        == ids
    )


@given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.shortcuts == {"words", "plain words", "marks", "capitals"}
    assert encoder(pa.array(texts, pa.binary())).to_pylist() == [
        ids_of(text).astype("<u2").tobytes() for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_file("byte_bpe_50k.json")
    text = "two  words\n"
    ids = TextEncoder(path, 70_000)(pa.array([text], pa.binary()))[0].as_py()
    assert np.frombuffer(ids, "<u4").tolist() == [
        *Tokenizer.from_file(path).encode(text).ids,
        70_000,
    ]


def test_token_files_handle_edge_cases_and_range_reads(
    spark, tmp_path, encoder, ids_of
):
    rng = random.Random(14)
    rows = [
        *make_edge_case_rows(rng),
        *((n, prose(rng, 20)) for n in rng.sample(range(500), 200)),
        *[(77, "same")] * 150,
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path / "tokens"),
        encoder,
        TokenFileLayout(12, 16, 300, 9000),
    )
    files = TokenFiles(spark, str(tmp_path / "tokens"))

    assert_rows_equal(
        files.documents().select("doc_id", "ids"),
        [(doc_id, ids_of(text).tobytes()) for doc_id, text in rows],
    )
    doc_ids, starts, lengths, ids = zip(
        *collect_tuples(files.documents().orderBy("start")), strict=True
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *itertools.accumulate(lengths)][:-1]
    for start, end in [(5, 6), (333, 20_011), (sum(lengths) - 3, 10**9), (40, 40)]:
        chunks = sorted(collect_tuples(files.tokens(start, end)))
        assert (
            b"".join(chunk for _, chunk in chunks) == b"".join(ids)[4 * start : 4 * end]
        )


def test_empty_input(spark, tmp_path, encoder):
    assert_rows_equal(
        write_token_files(
            documents(spark, []), str(tmp_path / "tokens"), encoder
        ).documents(),
        [],
    )


def test_report_on_sample_data(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc_id, text, _ in sorted(sample_documents(spark, sample_dir)):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_stream(spark, sample_dir), expected)
