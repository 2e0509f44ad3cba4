import uuid
from unittest.mock import Mock

import pytest
from py4j.protocol import CALL_COMMAND_NAME

from holdover import Schedule, TextLines, Watcher, directory_history, list_directory
from holdover.frames import create_local_df
from holdover.sources import listing, scans
from holdover.sources.directories import (
    build_history_from_listing,
    read_lines,
    read_pairs,
    version_files,
)
from holdover.sources.tables import SCHEMAS
from holdover.storage import statuses
from holdover.storage.filesystem import FileSystem
from tests.support.directories import WatcherHarness, epoch_ms_at
from tests.support.frames import assert_rows_equal

ENTRIES = [
    ("a [1],{b}+%20.txt", False, epoch_ms_at(0.001), 3),
    (".hidden", False, epoch_ms_at(-5), 3),
    ("_SUCCESS", False, epoch_ms_at(1), 0),
    ("folder", True, epoch_ms_at(7.999), 0),
]


@pytest.fixture
def watched(spark, tmp_path):
    return WatcherHarness(spark, tmp_path)


@pytest.fixture
def filled(watched):
    watched.put("folder/inside", 3)
    for name, is_dir, mtime_ms, length in ENTRIES:
        seconds = (mtime_ms - epoch_ms_at(0)) / 1000
        (
            watched.touch(name, seconds)
            if is_dir
            else watched.put(name, seconds, "x" * length)
        )
    return watched


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the temporary directory on ViewFS, a Hadoop file system with no Arrow client, and return its URI."""
    mount_table = f"mounts{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", f"file://{tmp_path}"
    )
    return f"viewfs://{mount_table}/data"


def test_listing_returns_all_top_level_entries_with_exact_mtimes(spark, filled):
    assert_rows_equal(list_directory(spark, str(filled.directory)), ENTRIES)


@pytest.mark.parametrize("page_size", [2, 3])
def test_hadoop_listing_is_paginated(spark, filled, mounted, monkeypatch, page_size):
    monkeypatch.setattr(listing, "PAGE_ENTRIES", page_size)
    monkeypatch.setattr(statuses, "STATUSES_PER_PAGE", page_size)
    assert_rows_equal(list_directory(spark, f"{mounted}/watched"), ENTRIES)


def test_hadoop_listing_avoids_per_entry_jvm_calls(
    spark, mounted, tmp_path, monkeypatch
):
    names = {f'"{number}",\n\\é😀' for number in range(1000)}
    fs = FileSystem(spark, mounted)
    assert not list(fs.entries(mounted))
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(client, "send_command", Mock(wraps=client.send_command))
    assert {name for name, _, _, _ in fs.entries(mounted)} == names
    assert (
        0
        < sum(
            call.args[0].startswith(CALL_COMMAND_NAME)
            for call in client.send_command.call_args_list
        )
        < 50
    )


def test_watcher_and_checkpoint_work_on_viewfs(spark, watched, mounted, tmp_path):
    watched.put("a", 15)
    watcher = Watcher(
        spark,
        f"{mounted}/watched",
        f"{mounted}/checkpoint",
        Schedule(10_000, start_ms=epoch_ms_at(0)),
    )
    with watcher:
        watched.advance(watcher, 20)
        watched.directory.rename(tmp_path / "unmounted")
        watched.advance(watcher, 30)
    assert watched.lines == {1: [], 2: ["a"], 3: ["a"]}
    assert not watcher.latest.listing_ok


def test_from_settings_configures_mount_path_filter_and_input_format(
    spark, watched, mounted
):
    settings = {
        "directory": f"{mounted}/watched",
        "checkpoint": f"{mounted}/checkpoint",
        "interval": "10s",
        "startMs": str(epoch_ms_at(0)),
        "include": r"\.kv$",
        "exclude": "^draft",
        "inputFormat": "org.apache.hadoop.mapreduce.lib.input.KeyValueTextInputFormat",
        "keyClass": "org.apache.hadoop.io.Text",
        "valueClass": "org.apache.hadoop.io.Text",
        "schema": "key string, value string",
        "option.mapreduce.input.keyvaluelinerecordreader.key.value.separator": "=",
    }
    settings = {f"spark.holdover.{name}": value for name, value in settings.items()}
    for name, mtime in [("a.kv", 5), ("b.txt", 15), ("draft.kv", 15)]:
        watched.put(name, mtime, f"{name}=1=2")
    with Watcher.from_settings(spark, settings) as watcher:
        watcher.advance(now_ms=epoch_ms_at(20))
        assert_rows_equal(watcher.snapshot(), [("a.kv", "1=2")])
    with pytest.raises(ValueError, match="no client"):
        Watcher.from_settings(spark, {**settings, "spark.holdover.lister": "arrow"})


@pytest.mark.parametrize("scheme", ["hdfs", "s3a", "gs", "abfs"])
def test_remote_directories_use_hadoop_lister_by_default(scheme):
    assert listing.get_lister(f"{scheme}://store/feed") is listing.list_through_hadoop


def test_listing_missing_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="cannot list"):
        list_directory(spark, str(tmp_path / "absent")).collect()


def test_remote_directories_can_be_listed_through_arrow(filled, monkeypatch):
    monkeypatch.setitem(listing.ARROW_SCHEMES, "remote", "file")
    renamed_dir = filled.directory.rename(filled.directory.with_name("a b%20#c"))
    assert sorted(listing._task_entries(f"remote://{renamed_dir}")) == sorted(ENTRIES)


def test_batch_replay_matches_watcher_output(spark, watched):
    for name, mtime in [
        ("before start", 0),
        ("a", 12),
        ("b", 20),
        ("set/c", -99),
        ("set/_SUCCESS", 0),
        ("d", 55),
    ]:
        watched.put(name, mtime)
    watched.touch("set", 31)
    watched.advance(watched.watcher(storage_level=None), 60)
    history = directory_history(
        spark, str(watched.directory), Schedule(10_000, start_ms=epoch_ms_at(0))
    )
    replayed_df = (
        TextLines()
        .read(version_files(history), keep=["version"])
        .join(history.timeline, "version")
    )
    assert_rows_equal(
        replayed_df.select("tick", "value"),
        [(tick, line) for tick, lines in watched.lines.items() for line in lines],
    )


def test_batch_replay_uses_arrival_times_when_provided(spark, watched):
    watched.put("late", 5)
    arrivals_df = create_local_df(
        spark,
        [("late", epoch_ms_at(25)), ("late", epoch_ms_at(45))],
        "path string, visible_ms long",
    )
    history = directory_history(
        spark,
        str(watched.directory),
        Schedule(10_000, start_ms=epoch_ms_at(0)),
        arrivals_df,
    )
    assert_rows_equal(history.manifest.select("path", "version"), [("late", 3)])


def test_multi_directory_replay_includes_empty_files_and_versions(spark, watched):
    feeds = [
        (
            feed_id,
            str(feed_id),
            "text",
            epoch_ms_at(0),
            10_000,
            4,
            epoch_ms_at(0),
            *[None] * 5,
        )
        for feed_id in (1, 2)
    ]
    for name, mtime, content in [
        ("1/a", 12, "x\nx"),
        ("1/blank", 13, ""),
        ("1/.hidden", 35, "y"),
        ("2/late", 5, "z"),
    ]:
        watched.put(name, mtime, content)
    arrivals_df = create_local_df(
        spark,
        [(2, "late", epoch_ms_at(41))],
        "feed_id long, path string, visible_ms long",
    )
    history = build_history_from_listing(
        create_local_df(spark, feeds, SCHEMAS["feeds"]),
        str(watched.directory),
        arrivals_df,
    )
    empty_versions = [(1, 1, 1, None, None, None), (2, 1, 4, None, None, None)]
    expected = [
        *empty_versions,
        *[(1, 2, 4, "a", epoch_ms_at(12), "x")] * 2,
        (1, 2, 4, "blank", epoch_ms_at(13), None),
    ]
    assert_rows_equal(read_lines(history, str(watched.directory)), expected)


def test_feeds_with_many_files_are_read_on_executors_with_per_feed_options(
    spark, watched, monkeypatch
):
    options_by_feed = {1: ("||", "="), 2: (None, None)}
    feeds = [
        (
            n,
            str(n),
            "pairs",
            epoch_ms_at(0),
            10_000,
            4,
            epoch_ms_at(0),
            *[None] * 3,
            *options,
        )
        for n, options in options_by_feed.items()
    ]
    for feed_id in options_by_feed:
        for number in range(150):
            watched.put(f"{feed_id}/{number}", 12, "a=b||c\td")
    arrivals_df = create_local_df(
        spark, [], "feed_id long, path string, visible_ms long"
    )
    history = build_history_from_listing(
        create_local_df(spark, feeds, SCHEMAS["feeds"]),
        str(watched.directory),
        arrivals_df,
    )
    monkeypatch.delattr(scans, "load_page")
    pairs_df = read_pairs(history, str(watched.directory)).drop("entry_id")
    assert_rows_equal(
        pairs_df, [(1, 2, "a", "b"), (1, 2, "c\td", ""), (2, 2, "a=b||c", "d")] * 150
    )


def test_seen_paths_are_tracked_above_the_broadcast_limit(watched):
    names = [f"{number:04}" for number in range(1100)]
    for name in names:
        watched.put(name, 5)
    with watched.watcher() as watcher:
        watched.advance(watcher, 10)
        watched.touch(names[0], 15)
        watched.put("new", 15)
        watched.advance(watcher, 20)
    assert watched.lines == {1: names, 2: ["new"]}


@pytest.mark.parametrize("lister", [None, listing.list_through_hadoop])
def test_mount_backed_by_shared_path_is_listed_on_executors_by_default(
    spark, watched, mounted, monkeypatch, lister
):
    driver_listed_dirs = []
    original_entries = FileSystem.entries
    monkeypatch.setattr(
        FileSystem,
        "entries",
        lambda fs, path: driver_listed_dirs.append(path) or original_entries(fs, path),
    )
    watched.put("a", 5)
    watched.put("set/b", 0)
    watched.touch("set", 15)
    schedule = Schedule(10_000, start_ms=epoch_ms_at(0))
    with Watcher(
        spark, f"{mounted}/watched", f"{mounted}/checkpoint", schedule, lister=lister
    ) as watcher:
        watched.advance(watcher, 20)
        watched.directory.rename(watched.directory.with_name("unmounted"))
        watched.advance(watcher, 30)
    assert watched.lines == {1: ["a"], 2: ["set/b"], 3: ["set/b"]}
    assert not watcher.latest.listing_ok
    assert bool(driver_listed_dirs) == (lister is not None)


def test_path_with_nested_mount_is_not_resolved(spark, mounted, tmp_path):
    (tmp_path / "plain").mkdir()
    link_config_key = f"fs.viewfs.mounttable.{mounted.split('/')[2]}.link./data/inner"
    spark._jsc.hadoopConfiguration().set(link_config_key, f"file://{tmp_path}/plain")
    fs = FileSystem(spark, mounted)
    assert fs.behind_mounts(f"{mounted}/plain") == f"file:{tmp_path}/plain"
    assert [fs.behind_mounts(path) for path in (mounted, f"{mounted}/absent")] == [
        mounted,
        f"{mounted}/absent",
    ]
