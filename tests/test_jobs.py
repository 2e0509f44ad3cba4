import pytest

from holdover.jobs.catch_up import catch_up, get_manifest_table
from holdover.jobs.loading import CSV_WITH_HEADER, ValidatedTable
from holdover.jobs.merging import UpsertTable
from holdover.jobs.serving import QualityThresholds, ValidatedServingTable, ServingTable
from holdover.jobs.store import SnapshotStore
from tests.support.frames import assert_rows_equal
from tests.support.shop import MINUTE_MS, ShopFixture, get_file_mtimes


@pytest.fixture
def shop(spark, tmp_path):
    return ShopFixture(spark, tmp_path / "tables")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_serving_table_overwrites_only_changed_feeds(spark, shop, output):
    def refresh(last_tick):
        shop.tick_to(last_tick)
        return ServingTable(spark, str(output)).refresh(shop.history, shop.prices)

    def read_serving_table():
        return (
            ServingTable(spark, str(output)).read().select("feed_id", "version", "sku")
        )

    shop.publish_prices(1, 1, a=1, b=1)
    shop.publish_prices(2, 1, z=1)
    shop.publish_prices(1, 3, c=1)
    shop.publish_prices(1, 4)
    assert refresh(1) == [1, 2]
    initial_mtimes = get_file_mtimes(output)
    initial_df = read_serving_table()
    assert refresh(2) == [] and get_file_mtimes(output) == initial_mtimes
    assert refresh(3) == [1]
    assert_rows_equal(read_serving_table(), [(1, 3, "c"), (2, 1, "z")])
    assert_rows_equal(initial_df, [(1, 1, "a"), (1, 1, "b"), (2, 1, "z")])
    assert refresh(4) == [1]
    assert_rows_equal(read_serving_table(), [(2, 1, "z")])
    assert refresh(3) == []


def test_serving_table_follow_commits_every_version_in_order(spark, shop, output):
    for feed_id, tick in [(1, 2), (1, 3), (1, 5), (2, 4)]:
        shop.publish_prices(feed_id, tick, a=tick)
    table = ServingTable(spark, str(output))
    for last_tick, n_commits in [(2, 2), (6, 2), (7, 0)]:
        shop.tick_to(last_tick)
        assert table.follow(shop.history, shop.prices) == n_commits
    assert_rows_equal(table.read().select("feed_id", "version"), [(1, 5), (2, 4)])
    all_versions_df = spark.read.parquet(*map(str, output.rglob("*.parquet")))
    assert_rows_equal(all_versions_df.select("price"), [(2,), (3,), (4,), (5,)])


def test_upsert_soft_deletes_missing_keys_and_restores_reinserted_keys(
    spark, shop, output
):
    def merge(last_tick):
        shop.tick_to(last_tick)
        table = UpsertTable(spark, str(output), "sku", ["price"])
        table.merge(shop.history, shop.prices)
        return table.read().drop("feed_id")

    shop.publish_prices(1, 1, a=1, b=2)
    shop.publish_prices(1, 2, a=None)
    shop.publish_prices(1, 4, a=None, b=2)
    assert_rows_equal(merge(3), [("a", None, 1, 2, None, 1), ("b", 2, 1, 1, 2, 0)])
    assert_rows_equal(merge(4), [("a", None, 1, 4, None, 1), ("b", 2, 1, 4, None, 0)])
    mtimes_before_rerun = get_file_mtimes(output)
    merge(9)
    assert get_file_mtimes(output) == mtimes_before_rerun


def test_catch_up_appends_only_new_entries_and_never_rewrites_a_tick(
    spark, shop, output
):
    def run_catch_up(last_tick):
        shop.tick_to(last_tick)
        return catch_up(shop.history, str(output)).drop("feed_id")

    early_entry = shop.announce(1, 1)
    future_entry = shop.announce(1, 4)
    assert_rows_equal(
        run_catch_up(2), [(early_entry, "admitted", 1), (future_entry, "pending", None)]
    )
    late_entry = shop.announce(1, 2)
    assert_rows_equal(
        run_catch_up(5),
        [
            (early_entry, "seen", 1),
            (future_entry, "admitted", 4),
            (late_entry, "admitted", 3),
        ],
    )
    mtimes_before_rerun = get_file_mtimes(output)
    assert_rows_equal(run_catch_up(5).select("verdict"), [("seen",)] * 3)
    assert (
        get_file_mtimes(output) == mtimes_before_rerun
        and get_manifest_table(spark, str(output)).read().count() == 3
    )


def test_catch_up_rejection_verdict_is_stable_across_runs(shop, output):
    shop.announce(1, 0)
    for _ in range(2):
        assert_rows_equal(
            catch_up(shop.history, str(output)).select("verdict"), [("pre_existing",)]
        )


def test_last_valid_version_is_served_when_validation_fails(spark, shop, output):
    shop.publish_prices(1, 1, a=1, b=1, c=1, d=1)
    shop.publish_prices(1, 2, a=1)
    shop.publish_prices(1, 3, a=None, b=1, c=1, d=1)
    shop.publish_prices(1, 4, a=5, b=5)
    shop.publish_prices(1, 5)
    for last_tick, expected_versions in [
        (3, [(1,)] * 4),
        (5, [(4,)] * 2),
        (5, [(4,)] * 2),
    ]:
        shop.tick_to(last_tick)
        table = ValidatedServingTable(
            spark, str(output), QualityThresholds("price IS NULL")
        )
        verdicts_df = table.refresh(shop.history, shop.prices).filter("feed_id = 1")
        assert_rows_equal(table.serving.read().select("version"), expected_versions)
    expected = [
        (1, "promoted", 1),
        (2, "shrunk", 1),
        (3, "dirty", 1),
        (4, "promoted", 4),
        (5, "empty", 4),
    ]
    assert_rows_equal(
        verdicts_df.select("version", "verdict", "serving_version"), expected
    )
    assert_rows_equal(
        table.quarantine.read().groupBy("version").count(), [(2, 1), (3, 4)]
    )


def test_backfill_writes_only_missing_versions(spark, shop, output):
    def backfill(last_tick):
        shop.tick_to(last_tick)
        store = SnapshotStore(spark, str(output), ["prices"])
        store.backfill(shop.history, {"prices": shop.prices})
        return store

    shop.publish_prices(1, 2, a=1, b=1)
    shop.publish_prices(1, 5, c=1)
    backfill(3)
    store = backfill(6)
    mtimes_before_rerun = get_file_mtimes(output)
    backfill(6)
    assert get_file_mtimes(output) == mtimes_before_rerun
    versions_df = (
        store.versions().filter("feed_id = 1").select("version", "until_tick", "n_rows")
    )
    assert_rows_equal(versions_df, [(1, 1, 0), (2, 4, 2), (5, 6, 1)])
    assert_rows_equal(
        store.snapshot("prices", 1, tick=4).select("sku"), [("a",), ("b",)]
    )


def test_maintenance_removes_expired_versions_and_compacts_small_files(
    spark, shop, output, tmp_path
):
    for tick in (1, 3, 3, 3, 9):
        shop.publish_prices(1, tick, a=tick)
    shop.tick_to(10)
    input_mtimes = get_file_mtimes(tmp_path / "tables")
    store = SnapshotStore(spark, str(output), ["prices"])
    store.backfill(shop.history, {"prices": shop.prices})
    assert len(list(output.glob("snapshots/**/version=3/*.parquet"))) == 3
    store = SnapshotStore(spark, str(output), ["prices"])
    assert store.maintain(shop.history, keep_ms=4 * MINUTE_MS) == []
    assert sorted(
        file.parent.name for file in output.glob("snapshots/**/*.parquet")
    ) == ["version=3", "version=9"]
    assert_rows_equal(store.snapshot("prices", 1, tick=7).select("price"), [(3,)] * 3)
    with pytest.raises(LookupError):
        store.snapshot("prices", 1, tick=6)
    mtimes_before_rerun = get_file_mtimes(output)
    store.maintain(shop.history, keep_ms=4 * MINUTE_MS)
    assert (
        get_file_mtimes(output) == mtimes_before_rerun
        and get_file_mtimes(tmp_path / "tables") == input_mtimes
    )


def test_load_is_idempotent_and_quarantines_invalid_lines(
    spark, shop, output, tmp_path
):
    (tmp_path / "landing" / "1").mkdir(parents=True)
    for tick, content in [(1, "sku,stock\na,1\nb,many\n"), (2, "sku,stock\nc,\n")]:
        (tmp_path / "landing" / "1" / f"{tick}.csv").write_text(content)
        shop.announce(1, tick, f"{tick}.csv")
    for last_tick in (1, 2, 2):
        shop.tick_to(last_tick)
        table = ValidatedTable(
            spark, str(output), CSV_WITH_HEADER, "sku string NOT NULL, stock int"
        )
        table.load(shop.history, str(tmp_path / "landing"))
    assert_rows_equal(
        table.records.read().select("version", "sku", "stock"),
        [(1, "a", 1), (2, "c", None)],
    )
    assert_rows_equal(
        table.quarantine.read().select("version", "problem", "raw_line"),
        [(1, "stock", "b,many")],
    )
