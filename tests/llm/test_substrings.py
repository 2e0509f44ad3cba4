"""Test substring deduplication against sliding-window counts, and the BWT merge against a full suffix sort."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from holdover.llm import bwt, queries, substrings
from holdover.llm.substrings import RepeatSearchConfig, remove_repeated_substrings
from tests.llm.support import documents, make_edge_case_rows, prose, sample_documents
from tests.support.frames import assert_rows_equal, physical_plan


def brute_force(rows, min_length):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        spans = [run.span() for run in re.finditer(b"\1+", repeat_mask)]
        cleaned_text = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        yield row[0], len(text), sum(repeat_mask), spans, cleaned_text


strings = st.lists(
    st.lists(st.sampled_from([1, 2, 256]), max_size=30), min_size=1, max_size=4
)


@given(st.lists(strings, min_size=1, max_size=4), st.integers(1, 35))
def test_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    texts = [
        np.array(
            [symbol for seq in shard for symbol in (*seq, bwt.END_SYMBOL)], np.uint16
        )
        for shard in shards
    ]
    transforms, suffix_arrays = zip(*map(bwt.transform, texts), strict=True)
    full_suffixes = [
        text[start:].tolist()
        for text, starts in zip(texts, suffix_arrays, strict=True)
        for start in starts
    ]
    suffixes = [
        suffix[: suffix.index(bwt.END_SYMBOL)][:depth] for suffix in full_suffixes
    ]
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    adjacent_pairs = itertools.pairwise(suffixes[row] for row in expected)

    merged = bwt.merge(transforms, depth)

    assert merged.interleave.tolist() == expected
    assert merged.common_prefix[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_edge_cases_and_repeat_boundaries(spark):
    rng = random.Random(1)
    letters = "".join(rng.choices("abcdefgh", k=1600))
    exact_length = letters[:400]
    too_short = letters[400:799]
    within_doc = letters[800:1200]
    split_text = letters[1200:]
    rows = [
        *make_edge_case_rows(rng, long_words=100_000),
        (1, f"1{exact_length}2"),
        (2, f"3{exact_length}4{too_short}5"),
        (3, f"6{too_short}7"),
        (4, f"{within_doc}-{within_doc}"),
        (5, "z" * 401),
        (6, "y" * 400),
        (13, "again " * 50_000),
        (7, split_text[:200]),
        (8, split_text[200:]),
        (9, split_text),
        (10, "é" * 199 + "xè"),
        (11, "é" * 199 + "xê"),
    ]
    rows.append((12, rows[4][1][440_000:480_000]))
    assert_rows_equal(
        remove_repeated_substrings(documents(spark, rows)), brute_force(rows, 400)
    )


def test_skewed_anchor_groups_are_split_without_losing_repeats(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(2)
    passages = [prose(rng, 20)[:length] for length in (22, 24, 60)]
    rows = [
        (
            n,
            "".join(
                [*rng.choices("ab", k=6), passages[n % 3], *rng.choices("ab", k=6)]
            ),
        )
        for n in range(150)
    ]
    strides = []
    original_search = substrings._repeated_runs
    monkeypatch.setattr(
        substrings,
        "_repeated_runs",
        lambda *args: strides.append(args[2]) or original_search(*args),
    )

    cleaned_df = remove_repeated_substrings(
        documents(spark, rows),
        RepeatSearchConfig(24, n_shards=3, pieces_per_merge=16, max_group=4),
    )

    assert_rows_equal(cleaned_df, brute_force(rows, 24))
    assert strides == [21, 3, 1]


def test_single_sort_drops_singleton_anchors_and_keeps_frequent_anchors(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(3)
    frequent, duplicated, unique = (
        "".join(rng.choices("abcdefgh", k=400)) for _ in range(3)
    )
    rows = list(enumerate([unique, duplicated, duplicated, *[frequent] * 50]))
    captured, original_stored = {}, substrings.stored

    def spy_stored(df, name):
        captured[name] = physical_plan(df), df.count()
        return original_stored(df, name)

    monkeypatch.setattr(substrings, "stored", spy_stored)

    assert_rows_equal(
        remove_repeated_substrings(documents(spark, rows)), brute_force(rows, 400)
    )
    plan, n_positions = captured["shared-places"]
    assert n_positions == len(rows) - 1
    assert re.findall(r"(?m)- (Exchange|Sort|HashAggregate|\w+Join)\b", plan) == [
        "Sort",
        "Exchange",
    ]


def test_empty_input(spark):
    assert_rows_equal(remove_repeated_substrings(documents(spark, [])), [])


def test_report_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(cleaned_text).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, cleaned_text in brute_force(
            sample_documents(spark, sample_dir), 400
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, sample_dir), expected)
