"""Test SimHash clustering against brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash

from holdover.frames import create_local_df
from holdover.llm import queries
from holdover.llm.components import EDGE_SCHEMA, connected_components
from holdover.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    tile_unresolved_pairs,
)
from tests.llm.support import documents, make_edge_case_rows, prose, sample_documents
from tests.support.frames import assert_rows_equal, settings, collect_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def groups_of(fingerprints, max_distance=4):
    groups = {value: {value} for value in fingerprints}
    for a, b in itertools.combinations(list(groups), 2):
        if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def brute_force(rows):
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    groups = groups_of(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, other in fingerprints
                if other in groups[value] and i is not None
            ),
            default=None,
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    original = prose(rng, 600)
    near_duplicates = [(n, f"{original} {prose(rng, n)}") for n in range(1, 12)]
    return [
        *make_edge_case_rows(rng, 5_000),
        *near_duplicates,
        (20, "A b"),
        (21, "a\tB "),
        (22, "É b"),
        (23, "é b"),
        (None, original),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, rows):
    expected = [
        (doc_id, signed(value), group) for doc_id, value, group in brute_force(rows)
    ]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    groups = groups_of(fingerprint(text) for _, text in rows)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]), reverse=True)
    first_by_group = {
        min(groups[fingerprint(text)]): (doc_id, text) for doc_id, text in sorted_rows
    }
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), first_by_group.values())


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_near_duplicates_share_a_key_with_all_chains_within_budget(
    distance, n_fingerprints
):
    rng = random.Random(4)
    config = SimHashConfig(max_distance=distance)
    masks = config.key_masks(n_fingerprints)
    chains = {
        start: [config.chain(start, n) for n in range(config.n_segments + 1)]
        for start, _ in masks
    }
    for _ in range(3000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            all(
                (diff_bits & chain).bit_count() <= config.budget(n)
                for n, chain in enumerate(chains[start])
            )
            for start, mask in masks
            if not diff_bits & mask
        )


def test_tiling_and_long_keys_preserve_clusters(spark, no_broadcast, monkeypatch):
    rng = random.Random(5)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    fingerprints = {flip_bits(centre, rng.randint(1, 6)) for _ in range(400)}
    for _ in range(40):
        fingerprints.update(
            itertools.accumulate(
                rng.choices([4, 4, 4, 5], k=8), flip_bits, initial=rng.getrandbits(64)
            )
        )
    long_key_masks = SimHashConfig().key_masks(10**9)
    monkeypatch.setattr(
        SimHashConfig, "key_masks", lambda self, n_fingerprints: long_key_masks
    )

    fingerprints_df = create_local_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected = [
        (signed(value), min(map(signed, group)))
        for value, group in groups_of(fingerprints).items()
    ]
    assert_rows_equal(
        cluster_fingerprints(fingerprints_df, SimHashConfig(tile_rows=16)), expected
    )


def test_large_cluster_is_paired_only_with_non_members(spark):
    large_cluster = range(2000)
    singletons = range(5000, 5020)
    rows = [
        *((n, 0, bucket, 0) for n in large_cluster for bucket in (1, 2)),
        *((n, 0, 1, n) for n in singletons),
    ]
    entries_df = create_local_df(
        spark, rows, "fingerprint long, first int, bucket long, root long"
    )
    tiles = {n: set() for n in [*large_cluster, *singletons]}
    for value, _, tile in collect_tuples(
        tile_unresolved_pairs(entries_df, tile_rows=10)
    ):
        tiles[value].add(tile)
    assert all(
        tiles[singleton] & tiles[other] for singleton in singletons for other in tiles
    )
    assert {len(tiles[member]) for member in large_cluster} == {2}


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((node, 1500) for node in range(1000, 2000)),
        (5000, 5000),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
    assert_rows_equal(
        components_df,
        [
            *((node, 0) for node in range(1, 300)),
            *((node, 1000) for node in range(1001, 2000)),
        ],
    )


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_report_on_sample_data(spark, sample_dir):
    expected = [
        (i, f"{value:016x}", group)
        for i, value, group in brute_force(sample_documents(spark, sample_dir))
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)
