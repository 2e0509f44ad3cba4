import itertools
import random
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature
from pathlib import Path

import pytest

from holdover.operators.windows import TickWindows
from holdover.plans.catalog import plans
from holdover.storage.table import StoredTable
from holdover.streaming import batches, state
from holdover.streaming.arrivals import SnapshotWindows, VersionLog
from holdover.streaming.blocklist import BlocklistFilter
from holdover.streaming.counters import UnitsPerVersion
from holdover.streaming.pricing import (
    FrequentMisses,
    UnmatchedRequestRetries,
    PricedRequests,
    TitledRequests,
    TopSkus,
)
from holdover.streaming.valuation import PositionValues
from tests.support.expected import assert_expected_result
from tests.support.frames import (
    TABLE_SCHEMAS,
    add_rows,
    assert_rows_equal,
    physical_plan,
    read_rows,
    collect_tuples,
    write_tables,
)
from tests.support.model import tick_of
from tests.support.shop import MINUTE_MS, ShopFixture

RESUMABLE_PLANS = [
    name
    for name, plan in plans().items()
    if plan.__module__.endswith(".streams") and "output" in signature(plan).parameters
]


@pytest.fixture
def shop(spark, tmp_path):
    return ShopFixture(spark, tmp_path / "tables", ("prices", "blocklist"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_in_waves(spark, name, whole_dir, scratch):
    """Run a plan over four incremental loads and check the final result.

    Each wave advances the feed clocks and appends entries and records. Requests arrive out of order
    over the first three waves; the last wave has none.
    """
    tables = {
        table: [vars(row) for row in read_rows(whole_dir, table)]
        for table in TABLE_SCHEMAS
    }
    feeds = {feed.feed_id: feed for feed in read_rows(whole_dir, "feeds")}
    entries_by_path = {
        (entry["feed_id"], entry["path"]): entry for entry in tables["dir_entries"]
    }

    def get_last_tick(feed, wave):
        return max(1, feed.last_tick * (wave + 1) // 4)

    def assign_wave(entry):
        """Return a wave no later than the first one whose clock reaches the entry's due tick."""
        top_entry = entries_by_path.get(
            (entry["feed_id"], entry["path"].partition("/")[0]), entry
        )
        feed = feeds.get(entry["feed_id"])
        due_tick = (
            0
            if feed is None
            else tick_of(feed, max(top_entry["mtime_ms"], top_entry["visible_ms"]))
        )
        return min(
            [
                entry["entry_id"] % 4,
                *(
                    wave
                    for wave in range(4)
                    if feed and get_last_tick(feed, wave) >= due_tick
                ),
            ]
        )

    wave_by_entry = {
        entry["entry_id"]: assign_wave(entry) for entry in tables["dir_entries"]
    }
    input_dir = write_tables(scratch / "tables")
    for wave in range(4):
        for table in ("dir_entries", "price_rows", "weight_rows", "raw_files"):
            add_rows(
                input_dir,
                table,
                [
                    row
                    for row in tables[table]
                    if wave_by_entry.get(row["entry_id"], 0) == wave
                ],
            )
        clocks = [
            {**vars(feed), "last_tick": get_last_tick(feed, wave)}
            for feed in feeds.values()
        ]
        add_rows(input_dir, "feeds", clocks, replace=True)
        if wave < 3:
            add_rows(input_dir, "requests", tables["requests"][wave::3])
        result = plans()[name](spark, input_dir, str(scratch / "job"))
    assert_expected_result(name, result, whole_dir)


@pytest.fixture(scope="module")
def in_waves(request, spark, awkward_dir, tmp_path_factory):
    """Run all selected plans concurrently up front, since small Spark jobs leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if "in_waves" in item.fixturenames
        ]
        scratch = tmp_path_factory.mktemp("waves")
        return {
            name: pool.submit(run_in_waves, spark, name, awkward_dir, scratch / name)
            for name in names
        }


@pytest.mark.parametrize("name", RESUMABLE_PLANS)
def test_result_is_independent_of_batching_order_restarts_and_clock_advances(
    in_waves, name
):
    in_waves[name].result()


def test_early_request_is_processed_at_its_tick_even_if_stream_is_idle(shop, folder):
    shop.publish_prices(1, 2, a=20)
    shop.request((1, 1, "a"), (2, 2, "a"))
    job = PricedRequests(shop.tables, folder)
    query = job.start(settle_every_s=0.2)
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result().select("request_id"), [(1,)])
        assert_rows_equal(job.early_rows().select("request_id"), [(2,)])
        shop.tick_to(2)
        deadline = time.monotonic() + 120
        while job.result().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    shop.request((2, 2, "a"), (3, 2, "a"))
    assert_rows_equal(
        job.drain().result().select("request_id", "price"),
        [(1, None), (2, 20), (3, 20)],
    )


def test_running_job_switches_to_a_new_price_list(shop, folder):
    shop.publish_prices(1, 1, a=10)
    shop.request((1, 1, "a"))
    job = PricedRequests(shop.tables, folder)
    query = job.start()
    try:
        query.processAllAvailable()
        shop.publish_prices(1, 2, a=20)
        shop.tick_to(2)
        shop.request((1, 1, "a"), (2, 2, "a"), (3, 1, "a"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("request_id", "version", "amount"),
        [(1, 1, 20), (2, 2, 40), (3, 1, 20)],
    )


def test_version_is_prepared_once_unless_files_are_added(shop, folder):
    shop.publish_prices(1, 1, a=10)
    for request_id in (1, 2):
        shop.request((request_id, 1, "b"))
        job = PricedRequests(shop.tables, folder).drain()
    assert len(job.table("price_lists").parts) == 1
    shop.publish_prices(1, 1, b=20)
    shop.request((3, 1, "b"))
    assert_rows_equal(
        job.drain().result().select("request_id", "price"),
        [(1, None), (2, None), (3, 20)],
    )


def test_version_is_rebuilt_when_a_file_in_its_directory_is_recorded_late(shop, folder):
    shop.announce(1, 1, "set", is_dir=True)
    shop.request((1, 1, "a"))
    job = PricedRequests(shop.tables, folder).drain()
    add_rows(
        shop.folder,
        "price_rows",
        [{"entry_id": shop.announce(1, 1, "set/late"), "line_no": 1, "sku": "a"}],
    )
    shop.request((2, 1, "a"))
    assert_rows_equal(
        job.drain().result().select("request_id", "matched"), [(1, False), (2, True)]
    )


def test_parts_are_compacted_and_evicted_versions_are_rebuilt(
    shop, folder, monkeypatch
):
    monkeypatch.setattr(state, "SPARE_PREPARED_PARTS", 1)
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 2)
    for tick in (1, 2, 3):
        shop.publish_prices(1, tick, a=tick)
        shop.tick_to(tick)
        shop.request((tick, tick, "a"))
        job = PricedRequests(shop.tables, folder).drain()
    assert [
        len(job.table(name).parts)
        for name in ("delivered", "price_lists", "priced_requests")
    ] == [2, 2, 2]
    assert job.table("delivered").read().columns == ["request_id", "arrived_ms"]
    assert not list(Path(folder, "inbox").rglob("*.parquet"))
    shop.request((1, 1, "a"), (2, 2, "a"), (4, 1, "a"))
    assert_rows_equal(
        job.drain().result().select("request_id", "price"),
        [(1, 1), (2, 2), (3, 3), (4, 1)],
    )


def test_max_disorder_bounds_deduplication_state_and_is_enforced(shop, folder):
    job = UnitsPerVersion(shop.tables, folder)
    job.max_disorder_ms = MINUTE_MS
    shop.tick_to(3)
    for tick in (1, 2, 3, 2):
        shop.request((tick, tick, "a"))
        job.drain()
    assert len(job.table("delivered").parts) == 2
    assert_rows_equal(job.result().select("units"), [(2,)] * 3)
    shop.request((1, 1, "a"))
    with pytest.raises(Exception, match="older than max_disorder_ms"):
        job.drain()


def test_sku_is_unblocked_once_a_newer_blocklist_omits_it(shop, folder):
    shop.publish(2, 1, "raw_files", [{"content": b"# b\n a \n"}])
    shop.publish(2, 2, "raw_files", [{"content": b"b\n"}])
    shop.tick_to(2)
    shop.request((1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (4, 99, "b"))
    job = BlocklistFilter(shop.tables, folder).drain()
    assert_rows_equal(job.passed.read().select("request_id"), [(2,), (3,)])
    assert_rows_equal(job.blocked.read().select("request_id"), [(1,), (1,), (4,)])
    shop.publish(2, 3, "raw_files", [{"content": b"c\n"}])
    shop.tick_to(3)
    assert_rows_equal(job.drain().blocked.read().select("request_id"), [(1,), (1,)])


def test_new_price_list_revalues_positions_without_new_requests(shop, folder):
    shop.publish_prices(1, 1, a=10)
    shop.publish_prices(1, 3, a=15, b=1)
    shop.request((1, 1, "a"), (2, 1, "b"))
    assert_rows_equal(
        PositionValues(shop.tables, folder).drain().result(), [(1, 1, 1, 2, 1, 20, 0)]
    )
    shop.tick_to(3)
    values_df = PositionValues(shop.tables, folder).drain().result()
    assert_rows_equal(
        values_df,
        [(1, 1, 1, 2, 1, 20, 0), (1, 2, 1, 2, 1, 20, 0), (1, 3, 3, 2, 0, 32, 12)],
    )


def test_titles_are_null_without_a_title_feed(shop, folder):
    shop.publish_prices(1, 1, a=10)
    shop.request((1, 1, "a"))
    assert_rows_equal(
        TitledRequests(shop.tables, folder).drain().result(),
        [(1, 1, 1, 10, None, None)],
    )


@pytest.mark.parametrize(
    ("create", "table", "column", "expected"),
    [
        (UnitsPerVersion, "inbox", "units", [4]),
        (UnitsPerVersion, "delivered", "units", [4]),
        (UnitsPerVersion, "units", "units", [4]),
        (
            partial(UnmatchedRequestRetries, patience_ticks=0),
            "rejected",
            "request_id",
            [1, 2],
        ),
    ],
)
def test_batch_retry_after_post_commit_crash_is_idempotent(
    shop, folder, monkeypatch, create, table, column, expected
):
    def commit_then_crash(self, *args, original_commit=StoredTable.commit, **kwargs):
        original_commit(self, *args, **kwargs)
        if self.path.endswith(table):
            raise RuntimeError("crashed")

    shop.request((1, 1, "a"))
    create(shop.tables, folder).drain()
    shop.request((2, 1, "a"))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="crashed"):
        patched.setattr(StoredTable, "commit", commit_then_crash)
        create(shop.tables, folder).drain()
    assert_rows_equal(
        create(shop.tables, folder).drain().result().select(column),
        [(value,) for value in expected],
    )


def test_pending_requests_persist_across_restarts_until_resolved_or_expired(
    shop, folder
):
    def run():
        return UnmatchedRequestRetries(shop.tables, folder, patience_ticks=2).drain()

    shop.request((1, 1, "coming"), (2, 1, "never"))
    assert_rows_equal(
        run().result().select("request_id", "status"), [(1, "waiting"), (2, "waiting")]
    )
    shop.publish_prices(1, 3, coming=7)
    shop.tick_to(3)
    assert_rows_equal(
        run().result().select("request_id", "status"), [(1, "resolved"), (2, "expired")]
    )
    shop.request((3, 3, "never"))
    job = run()
    expected = [(1, "resolved", 7), (2, "expired", None), (3, "waiting", None)]
    assert_rows_equal(job.result().select("request_id", "status", "price"), expected)
    assert_rows_equal(job.rejected.read().select("request_id"), [(2,)])


def test_frequent_misses_stay_within_error_bound_with_bounded_state(shop, folder):
    rng = random.Random(3)
    request_ids = itertools.count()
    exact_counts = Counter()
    shop.publish_prices(1, 1, listed=1)
    for wave in range(3):
        skus = (
            ["listed"] * 900
            + ["steady"] * 130
            + [f"burst{wave}"] * 200 * wave
            + [f"rare{rng.randrange(99)}" for _ in range(800)]
        )
        exact_counts.update(sku for sku in skus if sku != "listed")
        shop.request(*((next(request_ids), 1, sku) for sku in skus))
        job = FrequentMisses(shop.tables, folder, n_counters=19).drain()
    estimates = {
        sku: (total, count)
        for _, sku, total, count in collect_tuples(job.result(min_share=0.1))
    }
    assert {"steady", "burst2"} <= set(estimates) <= {"steady", "burst1", "burst2"}
    assert all(
        total == exact_counts.total() and 0 <= exact_counts[sku] - count <= total / 20
        for sku, (total, count) in estimates.items()
    )
    assert job.table("miss_counters").read().count() <= 20


def test_directory_totals_include_files_recorded_before_or_after_it(shop, folder):
    shop.tick_to(3)
    for path, length in [("set/before", 10), ("set", 0), ("set/after", 5)]:
        shop.announce(1, 2, path, is_dir=path == "set", length=length)
        log = VersionLog(shop.tables, folder).drain()
    totals_df = (
        log.result()
        .filter("feed_id = 1")
        .select("version", "next_version", "n_entries", "n_files", "n_bytes")
    )
    assert_rows_equal(totals_df, [(1, 2, 0, 0, 0), (2, None, 1, 2, 15)])


def test_versions_are_retained_until_no_open_window_needs_them(shop, folder):
    def run(last_tick):
        shop.tick_to(last_tick)
        job = SnapshotWindows(
            shop.tables, folder, TickWindows(length=4, step=2)
        ).drain()
        return (
            job.close_windows().select("end_tick", "n_ticks", "avg_price"),
            job.retained.read().count(),
        )

    shop.publish_prices(1, 1, a=10)
    shop.publish_prices(1, 4, a=30)
    windows_df, n_retained = run(5)
    assert_rows_equal(windows_df, [(2, 2, 10.0), (4, 4, 15.0)])
    assert n_retained == 2
    shop.publish_prices(1, 8, a=70)
    windows_df, n_retained = run(8)
    assert_rows_equal(
        windows_df, [(2, 2, 10.0), (4, 4, 15.0), (6, 4, 25.0), (8, 4, 40.0)]
    )
    assert n_retained == 2
    windows_df, n_retained = run(10)
    assert_rows_equal(windows_df.filter("end_tick = 10"), [(10, 4, 60.0)])
    assert n_retained == 1


def test_window_aggregation_shuffles_by_sku_only_once(shop, folder, monkeypatch):
    records = [("a", 99), ("a", 10), ("b", 5), ("b", None), (None, 7), ("", 1)]
    shop.publish(
        1, 1, "price_rows", [{"sku": sku, "price": price} for sku, price in records]
    )
    shop.publish_prices(1, 4, a=30, b=8)
    shop.tick_to(4)
    job = SnapshotWindows(shop.tables, folder, TickWindows(length=4, step=4)).drain()
    staged_dfs = []
    original_stage = StoredTable.stage
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df: staged_dfs.append(df) or original_stage(table, df),
    )
    expected = [("a", 4, 10, 30, 15.0), ("b", 4, 8, 8, 8.0), ("", 3, 1, 1, 1.0)]
    assert_rows_equal(job.close_windows().drop("feed_id", "end_tick"), expected)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*sku#", physical_plan(staged_dfs[0])
            )
        )
        == 1
    )


def test_ranking_partition_count_scales_with_totals_table_size(
    shop, folder, monkeypatch
):
    shop.publish_prices(1, 1, a=1, b=3)
    shop.request((1, 1, "a"), (2, 2, "b"), (3, 2, "a"))
    shop.tick_to(3)
    job = TopSkus(shop.tables, folder).drain()
    n_bytes = sum(
        file.stat().st_size for file in Path(folder, "sku_revenue").rglob("*.parquet")
    )
    monkeypatch.setattr(state, "TOTALS_BYTES_PER_TASK", n_bytes / 19.5)
    ranked_df = job.result(TickWindows(length=2), n=1)
    assert re.findall(
        r"hashpartitioning\(feed_id#\w+, sku#\w+, (\d+)\)", physical_plan(ranked_df)
    ) == ["20"]
    assert_rows_equal(
        ranked_df, [(1, 1, 1, "a", 2, 1), (1, 2, 1, "b", 6, 1), (1, 3, 1, "b", 6, 1)]
    )
