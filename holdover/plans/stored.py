"""Jobs that maintain persisted tables over a full run and return the stored results."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.frames import create_local_df
from holdover.jobs.catch_up import catch_up
from holdover.jobs.merging import UpsertTable
from holdover.jobs.serving import QualityThresholds, ValidatedServingTable, ServingTable
from holdover.jobs.store import SnapshotStore
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.keyed import get_latest_per_key
from holdover.parallel import run_in_parallel
from holdover.plans.prices import PriceFeeds
from holdover.schedule import Schedule
from holdover.sources.formats import SparkFormat
from holdover.sources.tables import RECORD_TABLES, Tables
from holdover.storage.publishing import Draft
from holdover.storage.workspace import materialize, work_folder
from holdover.streaming.checkpoint import Tick
from holdover.streaming.watcher import Watcher


def scheduled_runs(history: History, n_runs: int) -> list[History]:
    """Return the history as of each of ``n_runs`` evenly spaced runs. The last run covers the full history."""
    return [
        *(
            history.until(F.expr(f"last_tick * {run} div {n_runs}"))
            for run in range(1, n_runs)
        ),
        history,
    ]


def snapshot_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all typed feeds into a snapshot store, and return its versions with their sizes."""
    tables = Tables(spark, data_dir)
    store = SnapshotStore(
        spark, output or work_folder(spark, "snapshot-store"), list(RECORD_TABLES)
    )
    store.backfill(
        tables.history(*RECORD_TABLES),
        {kind: tables.read(name) for kind, name in RECORD_TABLES.items()},
    )
    return store.versions().select(
        *VERSION_KEY, "until_tick", "n_files", "n_bytes", "n_rows"
    )


def compact_snapshot_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the price feeds, apply an eight-hour retention period, and summarize the retained versions."""
    prices = PriceFeeds(spark, data_dir)
    store = SnapshotStore(
        spark, output or work_folder(spark, "snapshot-store"), ["prices"]
    )
    store.backfill(prices.history, {"prices": prices.records})
    store.maintain(prices.history, keep_ms=8 * 3_600_000)
    retained = store.snapshots["prices"].read()
    totals = retained.groupBy(*VERSION_KEY).agg(
        F.expr("count(*) AS n"), F.expr("sum(price) AS total")
    )
    versions = store.versions().join(totals, VERSION_KEY, "left")
    return versions.selectExpr(
        *VERSION_KEY,
        "from_tick",
        "until_tick",
        "coalesce(n, 0) AS n_rows",
        "cast(coalesce(total, 0) AS decimal(38, 2)) AS total_price",
    )


def replace_on_arrival(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep a serving table in sync with each price feed's latest snapshot, overwriting it for each version."""
    prices = PriceFeeds(spark, data_dir)
    records = prices.records.select("entry_id", "line_no", "sku", "category", "price")
    table = ServingTable(spark, output or work_folder(spark, "serving"))
    table.follow(prices.history, records)
    return table.read().select(*VERSION_KEY, *records.columns)


def merge_snapshots_into_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the price lists into a table of all SKUs ever listed, at the midpoint and again at the end."""
    prices = PriceFeeds(spark, data_dir)
    table = UpsertTable(
        spark, output or work_folder(spark, "merged"), "sku", ["price", "category"]
    )
    for history in scheduled_runs(prices.history, 2):
        table.merge(history, prices.records)
    return table.read()


def manifest_catch_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest at the midpoint and again at the end, and return each entry's status from the second run."""
    manifest_path = output or work_folder(spark, "manifest")
    partial_history, full_history = scheduled_runs(Tables(spark, data_dir).history(), 2)
    catch_up(partial_history, manifest_path)
    return catch_up(full_history, manifest_path)


def guarded_promotion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each feed's latest valid price list, quarantine invalid ones, and return the validation results."""
    prices = PriceFeeds(spark, data_dir)
    thresholds = QualityThresholds(
        bad_record="sku IS NULL OR price IS NULL OR price < 0"
    )
    return ValidatedServingTable(
        spark, output or work_folder(spark, "guarded"), thresholds
    ).refresh(prices.history, prices.records)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each feed's final price list, deduplicated by SKU, and verify its delivery.

    Each list is written to a new directory with its own watcher. Returns the records the watchers
    read back and the number of non-empty versions they observed, which is 1 for an atomic publish.
    """
    prices = PriceFeeds(spark, data_dir)
    latest_snapshots = prices.history.snapshots(
        prices.records, only=prices.history.versions.filter("next_version IS NULL")
    )
    price_lists = materialize(
        get_latest_per_key(latest_snapshots, "sku", ["price"]).sortWithinPartitions(
            "feed_id"
        ),
        "price-lists",
    )
    output_dir = work_folder(spark, "republished")
    jobs = [
        partial(_publish_and_confirm, price_lists, feed.feed_id, output_dir)
        for feed in prices.history.settings
    ]
    empty_df = create_local_df(
        spark, [], "feed_id long, sku string, price decimal(12,2), n_versions long"
    )
    return reduce(DataFrame.unionByName, run_in_parallel(spark, jobs), empty_df)


def _publish_and_confirm(lists: DataFrame, feed_id: int, folder: str) -> DataFrame:
    """Publish a feed's price list and read it back, running one watcher tick while staged and one after."""
    feed_prices = lists.filter(f"feed_id = {feed_id}").select("sku", "price")
    publish_dir = f"{folder}/lists/{feed_id}"
    checkpoint_dir = f"{folder}/checkpoints/{feed_id}"
    record_format = SparkFormat("parquet", feed_prices.schema)
    watcher = Watcher(
        feed_prices.sparkSession,
        publish_dir,
        checkpoint_dir,
        Schedule(60_000),
        record_format,
        storage_level=None,
    )
    non_empty_versions = set()

    def track_non_empty_version(tick: Tick, snapshot: DataFrame) -> None:
        if not snapshot.isEmpty():
            non_empty_versions.add(tick.version)

    draft = Draft(feed_prices, publish_dir)
    watcher.advance(track_non_empty_version, now_ms=watcher.clock.time_of(1))
    draft.publish("prices", at_ms=watcher.clock.time_of(2))
    watcher.advance(track_non_empty_version, now_ms=watcher.clock.time_of(2))
    return watcher.snapshot().selectExpr(
        f"{feed_id}L AS feed_id", "*", f"{len(non_empty_versions)}L AS n_versions"
    )
