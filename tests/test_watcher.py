import itertools
import os
import random
import threading
from functools import partial
from types import SimpleNamespace

import pytest

from holdover import (
    Draft,
    MissingFileError,
    Schedule,
    SparkFormat,
    TickWindows,
    WatchedLookup,
)
from holdover.frames import create_local_df
from holdover.functions.paths import python_filter
from holdover.functions.records import summarize_pairs
from holdover.sources.listing import list_on_executors
from holdover.streaming import checkpoint
from holdover.streaming.sinks import (
    CountSink,
    DistinctTickSink,
    TickSink,
    VersionSink,
    WindowCountSink,
)
from holdover.streaming.watcher import Watcher, WindowedWatcher
from tests.support.directories import WatcherHarness, epoch_ms_at
from tests.support.frames import assert_rows_equal, settings
from tests.support.model import follow


class Crash(Exception):
    pass


@pytest.fixture
def watched(spark, tmp_path):
    yield WatcherHarness(spark, tmp_path)
    spark.catalog.clearCache()


def test_new_files_replace_the_snapshot_and_idle_ticks_carry_it_forward(watched):
    watched.put("a", 25)
    watched.put("b", 42, "x\nx\n")
    watched.put("c", 45, "x\n")
    watched.advance(watched.watcher(), 60)
    assert watched.versions == [1, 1, 3, 3, 5, 5]
    assert list(watched.lines.values()) == [[], [], ["a"], ["a"], ["x"] * 3, ["x"] * 3]
    assert [tick.n_admitted for tick in watched.ticks] == [0, 0, 1, 0, 2, 0]


def test_intervals_are_closed_on_the_right_and_the_start_is_excluded(watched):
    for name, mtime in [("at start", 0), ("on tick", 10), ("just after", 10.001)]:
        watched.put(name, mtime)
    watched.advance(watched.watcher(), 20)
    assert watched.lines == {1: ["on tick"], 2: ["just after"]}


def test_late_file_is_admitted_at_discovery_tick_only_within_the_horizon(watched):
    watcher = watched.watcher()
    watched.advance(watcher, 90)
    watched.put("too old", 40)
    watched.put("late", 40.001)
    watched.advance(watcher, 100)
    assert watched.lines[9] == [] and watched.lines[10] == ["late"]


def test_existing_files_within_the_horizon_load_when_new_files_only_is_disabled(
    watched,
):
    watched.put("too old", -50)
    watched.put("recent", -49)
    watched.advance(watched.watcher(new_files_only=False), 10)
    assert watched.lines == {1: ["recent"]}


def test_zero_byte_file_empties_the_snapshot_and_hidden_files_are_ignored(watched):
    watched.put("a", 5)
    for name in (".tmp", "_SUCCESS", "x._COPYING_"):
        watched.put(name, 15)
    watched.put("empty", 25, "")
    watched.advance(watched.watcher(), 30)
    assert watched.versions == [1, 1, 3] and watched.lines[3] == []


def test_directory_counts_as_one_entry_and_loads_visible_files_non_recursively(watched):
    for name in ("set/p0", "set/p [1]", "set/_SUCCESS", "set/day=1/deep"):
        watched.put(name, -1000)
    watched.touch("set", 15)
    watched.advance(watched.watcher(), 20)
    assert watched.lines[2] == ["set/p [1]", "set/p0"]
    assert (watched.ticks[1].n_admitted, watched.ticks[1].n_files) == (1, 2)


def test_custom_path_filter_excludes_non_matching_files(watched):
    watched.put("a.txt", 5)
    watched.put("a.log", 15)
    watched.advance(
        watched.watcher(accept=python_filter(lambda name: name.endswith(".txt"))), 20
    )
    assert watched.versions == [1, 1]


def test_touched_file_is_readmitted_only_after_its_version_is_evicted(watched):
    watcher = watched.watcher(remember_s=20)
    watched.put("a", 5)
    watched.advance(watcher, 10)
    watched.touch("a", 15)
    watched.advance(watcher, 30)
    watched.put("b", 35)
    watched.advance(watcher, 40)
    watched.put("a", 45, "rewritten\n")
    watched.advance(watcher, 70)
    assert watched.versions == [1, 1, 1, 4, 4, 6, 6]
    assert watched.lines[6] == ["rewritten"]


def test_listing_failure_keeps_the_last_snapshot_and_is_recorded(watched, tmp_path):
    watcher = watched.watcher()
    watched.put("a", 5)
    watched.put("b", 15)
    watched.advance(watcher, 10)
    watched.directory.rename(tmp_path / "unmounted")
    watched.advance(watcher, 20)
    (tmp_path / "unmounted").rename(watched.directory)
    watched.advance(watcher, 30)
    assert watched.lines == {1: ["a"], 2: ["a"], 3: ["b"]}
    assert_rows_equal(
        watched.watcher().timeline().select("tick", "listing_ok"),
        [(1, True), (2, False), (3, True)],
    )


@pytest.mark.parametrize("where", ["planning", "task"])
def test_listing_failure_during_catch_up_affects_only_one_tick(watched, where):
    call_counter = itertools.count()

    def fail_first_listing(directories):
        if next(call_counter):
            return list_on_executors(directories)
        if where == "planning":
            raise Crash
        return list_on_executors(directories).filter("raise_error(directory) IS NULL")

    watched.put("b", 55)
    watched.advance(watched.watcher(lister=fail_first_listing), 290)
    assert [tick.listing_ok for tick in watched.ticks] == [False] + [True] * 28
    assert watched.lines[5] == [] and watched.lines[6] == watched.lines[29] == ["b"]


def test_non_utf8_filename_is_skipped(watched):
    # These invalid UTF-8 filenames are synthetic test data.
    for name in (os.fsdecode(b".\xff"), os.fsdecode(b"x\xff"), "a"):
        watched.put(name, 5, "line")
    watched.advance(watched.watcher(), 10)
    assert watched.lines == {1: ["line"]} and watched.ticks[0].listing_ok


def test_manifest_write_failure_aborts_the_run(watched):
    watcher = watched.watcher()
    watched.put("a", 5)
    (watched.checkpoint / "manifests").write_text("not a folder")
    with pytest.raises(Exception, match="manifests"):
        watched.advance(watcher, 10)
    assert watcher.latest is None


def test_restart_restores_the_clock_and_backfills_missed_ticks(watched):
    watched.put("a", 5)
    with watched.watcher() as first_run:
        watched.advance(first_run, 20)
    watched.put("b", 35)
    watched.put("c", 45)
    watched.advance(watched.watcher(start=58), 61)
    assert watched.versions == [1, 1, 1, 4, 5, 5]
    assert [tick.ran_ms for tick in watched.ticks[2:]] == [epoch_ms_at(61)] * 4
    assert watched.lines[3] == ["a"]


def test_restart_raises_when_a_current_snapshot_file_is_missing(watched):
    watched.put("a", 5)
    watched.put("b", 5)
    with watched.watcher() as first_run:
        watched.advance(first_run, 10)
    (watched.directory / "b").unlink()
    with pytest.raises(MissingFileError, match="watched/b"):
        watched.advance(watched.watcher(), 20)


def test_checkpoint_for_another_directory_is_rejected(spark, watched, tmp_path):
    watched.watcher()
    with pytest.raises(ValueError, match="belongs to"):
        Watcher(
            spark, str(tmp_path / "other"), str(watched.checkpoint), Schedule(10_000)
        )


@pytest.mark.parametrize("written", [False, True])
def test_crashed_tick_is_replayed_with_the_same_files_and_written_exactly_once(
    spark, watched, tmp_path, written
):
    sink = TickSink(spark, str(tmp_path / "out"))

    def crashing_sink(tick, lines_df):
        if written or tick.tick != 2:
            sink(tick, lines_df)
        if tick.tick == 2:
            raise Crash

    watched.put("a", 15)
    with pytest.raises(Crash), watched.watcher() as first_run:
        first_run.advance(crashing_sink, epoch_ms_at(20))
    watched.put("came during the crash", 16)
    watched.watcher().advance(sink, epoch_ms_at(30))
    assert_rows_equal(
        sink.read().select("tick", "version", "value"),
        [(2, 2, "a"), (3, 3, "came during the crash")],
    )


def test_evicting_a_version_removes_its_cache_and_manifest(watched):
    watcher = watched.watcher(remember_s=20)
    watched.put("a", 5)
    watched.advance(watcher, 20)
    first_snapshot_df = watcher.snapshot()
    watched.put("b", 25)
    watched.advance(watcher, 30)
    assert first_snapshot_df.is_cached and watcher.snapshot(2) is first_snapshot_df
    watched.advance(watcher, 40)
    assert not first_snapshot_df.is_cached
    assert len(list((watched.checkpoint / "manifests").iterdir())) == 1
    assert_rows_equal(watcher.manifest().select("version", "path"), [(3, "b")])
    assert (watched.directory / "a").exists()
    with pytest.raises(LookupError):
        watcher.snapshot(2)


def test_window_counts_a_carried_forward_snapshot_once_per_tick(watched):
    watcher = watched.watcher(remember_s=10, window_ticks=3)
    assert watcher.window(3).count() == 0
    watched.put("a", 5)
    watched.put("b", 35)
    watched.advance(watcher, 40)
    assert_rows_equal(watcher.window(3), [("a", 2), ("a", 3), ("b", 4)])


def test_window_state_persists_beyond_the_horizon_and_across_restarts(
    spark, watched, tmp_path
):
    sink = WindowCountSink(spark, str(tmp_path / "out"))

    def run(seconds):
        paths = (str(watched.directory), str(watched.checkpoint))
        schedule = Schedule(10_000, 10, start_ms=epoch_ms_at(0))
        with WindowedWatcher(
            spark, *paths, schedule, windows=TickWindows(length=4, step=2)
        ) as watcher:
            watcher.advance(sink, epoch_ms_at(seconds))
        return watcher

    watched.put("a", 5, "x\nx\nold\n")
    watched.put("b", 25, "x\n")
    run(30)
    watched.put("too old, although a window is open", 21)
    watcher = run(70)
    windows_df = sink.read().select(
        "end_tick", "n_ticks", "n_copies", "first_version", "last_version"
    )
    assert_rows_equal(
        windows_df.filter("value = 'x'"),
        [(2, 2, 4, 1, 1), (4, 4, 6, 1, 3), (6, 4, 4, 3, 3)],
    )
    assert_rows_equal(
        windows_df.filter("value != 'x'"), [(2, 2, 2, 1, 1), (4, 2, 2, 1, 1)]
    )
    assert_rows_equal(watcher.manifest().select("path"), [("b",)])


def test_long_idle_run_keeps_serving_the_snapshot_and_paginates_the_timeline(
    watched, monkeypatch
):
    monkeypatch.setattr(checkpoint, "TICKS_PER_PAGE", 16)
    watched.put("a", 5)
    watched.watcher().advance(now_ms=epoch_ms_at(500))
    watched.advance(watched.watcher(), 1000)
    assert watched.lines[100] == ["a"]
    assert_rows_equal(
        watched.watcher().timeline().select("tick", "version"),
        [(tick, 1) for tick in range(1, 101)],
    )
    assert (watched.checkpoint / "state.json").stat().st_size < 2_000


@pytest.mark.parametrize("seed", range(3))
def test_matches_reference_model_across_mtime_updates_and_downtime(watched, seed):
    rng = random.Random(seed)
    feed = SimpleNamespace(
        zero_ms=epoch_ms_at(0),
        start_ms=epoch_ms_at(0),
        slide_ms=10_000,
        last_tick=24,
        new_files_only=True,
        min_remember_s=20,
    )
    entries, touches = [], []
    for entry_id in range(10):
        visible_s = rng.randrange(0, 200, 5)
        mtime_ms = epoch_ms_at(visible_s + rng.choice([-25, -10, 0, 0, 15]))
        entries.append(
            SimpleNamespace(
                entry_id=entry_id,
                path=f"f{entry_id}",
                is_dir=False,
                mtime_ms=mtime_ms,
                visible_ms=epoch_ms_at(visible_s),
            )
        )
        touches += [
            SimpleNamespace(
                entry_id=entry_id,
                kind="touch",
                at_ms=epoch_ms_at(rng.randrange(visible_s, 240, 5)),
            )
            for _ in range(3)
        ]
    run_times = sorted({*rng.sample(range(10, 240, 10), 6), 240})
    outages = [
        SimpleNamespace(
            kind="stopped", from_ms=epoch_ms_at(a) + 1, to_ms=epoch_ms_at(b)
        )
        for a, b in zip([0, *run_times], run_times)
    ]
    for now in run_times:
        for entry in entries:
            if entry.visible_ms <= epoch_ms_at(now):
                touch_times = [
                    touch.at_ms
                    for touch in touches
                    if touch.entry_id == entry.entry_id
                    and touch.at_ms <= epoch_ms_at(now)
                ]
                watched.put(
                    entry.path,
                    (max(touch_times, default=entry.mtime_ms) - epoch_ms_at(0)) / 1000,
                )
        watched.advance(
            watched.watcher(remember_s=20, window_ticks=2 * seed, storage_level=None),
            now,
        )
    expected = follow(feed, entries, touches, outages, window_ticks=2 * seed)
    assert watched.versions == [tick.version for tick in expected]
    assert watched.lines == {
        tick.tick: sorted(file.path for file in tick.files) for tick in expected
    }


def test_draft_is_published_atomically_and_read_with_the_declared_schema(
    spark, watched, tmp_path
):
    watcher = watched.watcher(SparkFormat("parquet", "id long"))
    sink = VersionSink(spark, str(tmp_path / "out"))
    draft = Draft(spark.range(0, 100, numPartitions=4), str(watched.directory))
    watcher.advance(sink, epoch_ms_at(10))
    assert (
        watcher.snapshot().dtypes == [("id", "bigint")] and watcher.snapshot().isEmpty()
    )
    draft.publish("ids", epoch_ms_at(15))
    watcher.advance(sink, epoch_ms_at(30))
    assert_rows_equal(sink.read(), [(row_id, 2) for row_id in range(100)])
    with pytest.raises(FileExistsError):
        Draft(spark.range(1), str(watched.directory)).publish("ids")


def test_runs_on_the_wall_clock_from_session_settings(spark, watched):
    conf = {
        "spark.holdover.directory": str(watched.directory),
        "spark.holdover.checkpoint": str(watched.checkpoint),
        "spark.holdover.interval": "300ms",
        "spark.streaming.minRememberDuration": "2min",
    }
    carried_forward = threading.Event()

    def handle_tick(tick, lines_df):
        watched.receive(tick, lines_df)
        if tick.carried and tick.n_files:
            carried_forward.set()

    with settings(spark, conf), Watcher.from_settings(spark) as watcher:
        query = watcher.start(handle_tick)
        Draft(spark.sql("SELECT 'live'"), str(watched.directory), "text").publish(
            "first"
        )
        assert carried_forward.wait(60)
    assert watcher.clock.horizon_ticks == 400 and not query.isActive
    assert [tick.tick for tick in watched.ticks] == list(
        range(1, len(watched.ticks) + 1)
    )
    assert watched.lines[len(watched.ticks)] == ["live"]


def test_timestamp_stream_replaces_the_wall_clock_and_feeds_all_sinks(
    spark, watched, tmp_path
):
    sinks = [
        sink_cls(spark, str(tmp_path / sink_cls.__name__))
        for sink_cls in (VersionSink, DistinctTickSink, CountSink)
    ]
    watched.put("a", 15, "x\nx\n")
    spark.range(1).selectExpr(f"{epoch_ms_at(39)} AS now_ms").write.json(
        str(tmp_path / "times")
    )
    with watched.watcher() as watcher:
        timestamps_df = spark.readStream.schema("now_ms long").json(
            str(tmp_path / "times")
        )
        watcher.start(
            lambda tick, lines_df: [sink(tick, lines_df) for sink in sinks],
            timestamps_df,
        ).processAllAvailable()
    version_sink, distinct_sink, count_sink = sinks
    assert_rows_equal(
        version_sink.per_tick(watcher.timeline()).select("tick", "value"),
        [(2, "x"), (3, "x")] * 2,
    )
    assert_rows_equal(
        version_sink.with_tick_counts(watcher.timeline()).select("value", "n_ticks"),
        [("x", 2)] * 2,
    )
    assert_rows_equal(
        distinct_sink.read().select("tick", "value", "n_copies"),
        [(2, "x", 2), (3, "x", 2)],
    )
    assert_rows_equal(
        count_sink.per_tick(watcher.timeline()).select("tick", "n_records"),
        [(1, 0), (2, 2), (3, 2)],
    )


def test_replayed_fact_batch_joins_the_same_snapshot(spark, watched, tmp_path):
    join_results = []

    def run(fail: bool):
        def handle_batch(batch_df, batch_id, snapshot_df):
            join_results.append(
                (
                    batch_id,
                    [
                        row.value
                        for row in batch_df.join(snapshot_df, "value").collect()
                    ],
                )
            )
            if fail:
                raise Crash

        with Watcher(
            spark, str(watched.directory), str(watched.checkpoint), Schedule(50)
        ) as watcher:
            facts_df = spark.readStream.text(str(tmp_path / "facts"))
            watcher.start_with_facts(
                facts_df, handle_batch, availableNow=True
            ).awaitTermination()

    def publish(name: str):
        (watched.directory / name).write_text(name)
        (tmp_path / "facts" / name).write_text("a\nb\n")
        threading.Event().wait(0.1)

    (tmp_path / "facts").mkdir()
    run(fail=False)
    publish("a")
    with pytest.raises(Exception, match="Crash"):
        run(fail=True)
    publish("b")
    run(fail=False)
    assert join_results == [(0, ["a"]), (0, ["a"]), (1, ["b"])]


def test_early_late_and_retried_facts_join_the_version_as_of_their_tick(
    spark, watched, tmp_path
):
    schema = "id long, arrived_ms long, sku string"
    facts_dir = str(tmp_path / "facts")

    class CrashingLookup(WatchedLookup):
        def process(self, batch_df):
            super().process(batch_df)
            raise Crash

    def run(seconds, facts, job_cls=WatchedLookup):
        if facts:
            create_local_df(
                spark,
                [
                    (fact_id, epoch_ms_at(arrived_s), "a")
                    for fact_id, arrived_s in facts
                ],
                schema,
            ).write.mode("append").parquet(facts_dir)
        with watched.watcher(remember_s=10) as watcher:
            summarize_titles = partial(summarize_pairs, key="sku", value="title")
            job = job_cls(
                spark,
                str(tmp_path / "job"),
                watcher,
                schema,
                ["sku"],
                summarize_titles,
                now_ms=lambda: epoch_ms_at(seconds),
            )
            return job.drain(spark.readStream.schema(schema).parquet(facts_dir))

    watched.put("first", 15, "a\tone\na\tOne\na\n")
    assert run(5, [(1, 3)]).early_rows().count() == 1
    with pytest.raises(Exception, match="Crash"):
        run(20, [(2, 12), (2, 12), (3, 21)], CrashingLookup)
    watched.put("second", 25, "a\ttwo\n")
    assert run(30, []).early_rows().isEmpty()
    joined_df = (
        run(90, [(4, 20), (5, 91)])
        .result()
        .select("id", "tick", "version", "n_matches", "title")
    )
    assert_rows_equal(
        joined_df,
        [
            (1, 1, 1, None, None),
            *[(2, 2, 2, 2, "one")] * 2,
            (3, 3, 3, 1, "two"),
            (4, 2, 2, 2, "one"),
        ],
    )
