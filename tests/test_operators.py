import math
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdover.frames import create_local_df
from holdover.operators import keyed, membership, ranges, sketches
from holdover.operators.replacements import resolve_link_chains
from holdover.operators.retention import compute_release_schedule
from holdover.operators.serving import get_snapshot_as_of
from holdover.plans.changes import unchanged_republications
from holdover.plans.lookups import range_lookup
from holdover.plans.streams import retrain_publish_and_score
from tests.support.expected import RETRAINING_MS, assert_expected_result
from tests.support.frames import (
    add_rows,
    assert_rows_equal,
    physical_plan,
    read_rows,
    collect_tuples,
    write_tables,
)
from tests.support.shop import MINUTE_MS, ShopFixture


@pytest.mark.parametrize("centre", [0, 2**63 - 5_001, -(2**63) + 5_000])
def test_range_lookup_with_heavy_overlap_is_exact_and_bounded_per_block(
    spark, tmp_path, centre
):
    rng = random.Random(centre)
    shop = ShopFixture(spark, tmp_path, ("ranges",))
    bounds = [
        sorted(centre + rng.randint(-5_000, 5_000) for _ in range(2))
        for _ in range(600)
    ]
    bounds += [(centre + 7, centre + 7)] * 200 + [(-(2**63), 2**63 - 1)]
    shop.publish(
        1,
        1,
        "range_rows",
        [
            {"first_address": low, "last_address": high, "area": str(n)}
            for n, (low, high) in enumerate(bounds)
        ],
    )
    addresses = [*range(centre - 5_000, centre + 5_001), 2**62, -(2**62)]
    add_rows(
        shop.folder,
        "requests",
        [
            {"request_id": n, "arrived_ms": 1, "address": address}
            for n, address in enumerate(addresses)
        ],
    )
    assert_expected_result(
        "range_lookup", range_lookup(spark, shop.folder), shop.folder
    )
    snapshots_df = shop.history.snapshots(shop.tables.read("range_rows"))
    blocks_df = ranges.index_ranges_by_block(
        shop.history, snapshots_df, ("first_address", "last_address"), []
    )
    assert (
        blocks_df.groupBy(*ranges.BLOCK_KEY).count().agg(F.max("count")).first()[0]
        <= ranges.MAX_ENDPOINTS_PER_CELL + 1
    )


@pytest.mark.parametrize(
    ("sku", "shuffles"),
    [
        ("nullif(id % 1000, 7)", ["20), REPARTITION_BY_NUM"]),
        (
            "if(id % 5 = 0, 0, id % 1000)",
            ["20), REPARTITION_BY_NUM", "8), ENSURE_REQUIREMENTS"],
        ),
    ],
)
def test_key_versions_are_colocated_in_one_shuffle_unless_skewed(
    spark, monkeypatch, sku, shuffles
):
    records_df = spark.range(10_000).selectExpr(
        "id % 2 AS feed_id",
        "id % 3 AS version",
        f"{sku} AS sku",
        "1L AS entry_id",
        "id AS line_no",
        "-id AS price",
    )
    monkeypatch.setattr(keyed, "RECORD_BYTES_PER_TASK", 4_000)
    colocated_df = keyed.get_latest_per_key(
        records_df, "sku", ["price"], versions_together=True
    )
    assert (
        re.findall(
            r"Exchange hashpartitioning\(.*, (\d+\), \w+)", physical_plan(colocated_df)
        )
        == shuffles
    )
    assert_rows_equal(
        colocated_df,
        collect_tuples(keyed.get_latest_per_key(records_df, "sku", ["price"])),
    )


def test_link_resolution_handles_long_chains_cycles_and_dangling_links(spark):
    links = {f"chain{n}": f"chain{n + 1}" for n in range(700)} | {"chain700": None}
    links |= {f"loop{n}": f"loop{(n + 1) % 64}" for n in range(64)} | {
        "self": "self",
        "into": "loop3",
    }
    links |= {"lost1": "lost2", "lost2": "absent"}
    links_df = create_local_df(
        spark,
        [(1, 1, *link, 9) for link in links.items()],
        "feed_id long, version long, key string, link string, value int",
    )
    expected = [(f"chain{n}", "resolved", "chain700", 700 - n, 9) for n in range(700)]
    expected += [
        (key, "cycle", None, None, None)
        for key in links
        if key.startswith(("loop", "self", "into"))
    ]
    expected += [
        ("lost1", "dangling", "absent", 2, None),
        ("lost2", "dangling", "absent", 1, None),
    ]
    assert_rows_equal(
        resolve_link_chains(links_df, "key", "link", "value").drop(
            "feed_id", "version"
        ),
        expected,
    )


def test_republications_are_compared_as_multisets_of_full_records(spark, tmp_path):
    shop = ShopFixture(spark, tmp_path, ("prices",))
    row_a = {"sku": "a"}
    row_b = {"sku": "b", "price": Decimal(1)}
    versions = [
        ([[row_a, row_b]], "new"),
        ([[row_b], [row_a]], "unchanged"),
        ([[row_a, row_a, row_a, row_b]], "new"),
        ([[row_a, row_b, row_b, row_b]], "new"),
        ([[row_b, row_a]], "rollback"),
        ([[row_a]], "new"),
        ([[{"title": "a"}]], "new"),
        ([[{**row_a, "tags": []}]], "new"),
        ([[{**row_a, "tags": [None]}]], "new"),
        ([[{**row_a, "pack": {}}]], "new"),
        ([[{**row_a, "changed_at": datetime(2024, 1, 1, microsecond=1)}]], "new"),
        ([[{**row_a, "changed_at": datetime(2024, 1, 1, microsecond=2)}]], "new"),
        ([[]], "new"),
        ([[], []], "unchanged"),
    ]
    for tick, (files, _) in enumerate(versions, 1):
        for records in files:
            shop.publish(1, tick, "price_rows", records)
    shop.tick_to(len(versions))
    statuses_df = unchanged_republications(spark, shop.folder).select(
        "version", "status"
    )
    assert_rows_equal(
        statuses_df, [(tick, status) for tick, (_, status) in enumerate(versions, 1)]
    )


@pytest.mark.parametrize(("third", "second_released"), [(7, 8), (5, 6)])
def test_version_is_released_once_no_retained_tick_uses_it(
    spark, tmp_path, third, second_released
):
    shop = ShopFixture(spark, tmp_path, ("prices",), remember_s=120)
    for tick in (1, 3, third):
        shop.announce(1, tick)
    shop.tick_to(7)
    releases_df = compute_release_schedule(shop.history).select(
        "version", "release_tick", "expired"
    )
    assert_rows_equal(
        releases_df,
        [
            (1, 4, True),
            (3, second_released, second_released <= 7),
            (third, None, False),
        ],
    )


def test_snapshot_as_of_timestamp_or_tick(spark, tmp_path):
    shop = ShopFixture(spark, tmp_path)
    shop.publish_prices(1, 1, old=1)
    shop.publish_prices(1, 3, new=1)
    shop.publish_prices(2, 1, other=1)
    shop.tick_to(4)
    cases = [
        ({"at_ms": MINUTE_MS - 1}, []),
        ({"at_ms": 3 * MINUTE_MS - 1}, ["old"]),
        ({"tick": 3}, ["new"]),
        ({"tick": 99}, ["new"]),
    ]
    for as_of, expected_skus in cases:
        assert_rows_equal(
            get_snapshot_as_of(shop.history, shop.prices, 1, **as_of).select("sku"),
            [(sku,) for sku in expected_skus],
        )


@pytest.fixture(scope="module")
def large_versions(spark):
    """Return four versions of 200,000 keys. Versions 2, 3 and 4 share half, all and none of version 1's keys."""
    start_keys = {1: 0, 2: 100_000, 3: 0, 4: 10**9}
    version_dfs = [
        spark.range(start, start + 200_000, numPartitions=version).selectExpr(
            "1L AS feed_id", f"{version}L AS version", "id AS key"
        )
        for version, start in start_keys.items()
    ]
    return (
        version_dfs[0].union(version_dfs[1]).union(version_dfs[2]).union(version_dfs[3])
    )


def test_estimates_overlap_of_versions_exceeding_sketch_size(large_versions):
    overlap = {
        (a, b): jaccard
        for _, a, b, jaccard in collect_tuples(
            sketches.version_overlap(large_versions, ["key"])
        )
    }
    assert (overlap[1, 3], overlap[1, 4], len(overlap)) == (1, 0, 6)
    assert overlap[1, 2] == pytest.approx(1 / 3, abs=0.03)


def test_estimates_distinct_counts_of_large_versions(large_versions):
    estimates = sorted(
        collect_tuples(sketches.approx_distinct_per_version(large_versions, "key"))
    )
    assert [row[3] for row in estimates] == pytest.approx([200_000] * 4, rel=0.03)
    assert [row[4] for row in estimates] == pytest.approx(
        [200_000, 300_000, 300_000, 500_000], rel=0.03
    )


def test_bloom_filters_are_compact_with_low_false_positive_rate(
    spark, large_versions, tmp_path
):
    history = ShopFixture(spark, tmp_path).history
    bloom_filters_df = membership.build_bloom_filters(
        history, large_versions.filter("version = 1"), "key"
    )
    assert (
        bloom_filters_df.selectExpr("sum(8 * size(words))").first()[0]
        <= 2 * 200_000 + 512
    )
    facts_df = spark.range(400_000).selectExpr(
        "id", "1L AS feed_id", "1L AS version", "id AS key"
    )
    probed_df = membership.probe_bloom_filters(
        history, facts_df, bloom_filters_df, "key", fact_id="id"
    )
    positive_rates = dict(
        collect_tuples(
            probed_df.groupBy(F.expr("key < 200000")).agg(
                F.expr("avg(int(maybe_present))")
            )
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01


def test_retrained_models_beat_base_rate_log_loss_on_later_requests(spark, sample_dir):
    labeled_requests = {
        request.request_id: request
        for request in read_rows(sample_dir, "requests")
        if request.accepted is not None
    }
    training_labels = [
        [r.accepted for r in labeled_requests.values() if r.arrived_ms <= cutoff_ms]
        for cutoff_ms in RETRAINING_MS
    ]
    base_rates = [sum(labels) / len(labels) for labels in training_labels]
    model_loss = baseline_loss = 0
    for request_id, model_no, _, probability in collect_tuples(
        retrain_publish_and_score(spark, sample_dir)
    ):
        if request_id in labeled_requests:
            is_rejected = not labeled_requests[request_id].accepted
            model_loss -= math.log(abs(is_rejected - probability))
            baseline_loss -= math.log(abs(is_rejected - base_rates[model_no - 1]))
    assert model_loss <= 0.97 * baseline_loss


def test_training_does_not_leak_future_labels(spark, tmp_path):
    arrival_times = [
        RETRAINING_MS[0],
        RETRAINING_MS[0] + 1,
        RETRAINING_MS[1],
        RETRAINING_MS[1] + 1,
    ]
    requests = [
        {"request_id": n, "arrived_ms": arrived_ms, "accepted": True if n else None}
        for n, arrived_ms in enumerate(arrival_times)
    ]
    scores_df = retrain_publish_and_score(
        spark, write_tables(tmp_path, requests=requests)
    )
    assert_rows_equal(scores_df, [(1, 1, 0, 0.5), (2, 1, 0, 0.5), (3, 2, 2, 0.75)])
