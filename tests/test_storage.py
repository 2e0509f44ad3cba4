from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdover.storage import filesystem
from holdover.storage.filesystem import FileSystem
from holdover.storage.table import StoredTable, every_part
from holdover.storage.workspace import materialize, scratch_work, work_folder
from tests.support.frames import assert_rows_equal


def rows(spark, label: str, *groups: int):
    return spark.range(1).select(
        F.explode(F.lit(list(groups))).alias("group"), F.lit(label).alias("label")
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table [1]"), ["group"])


def test_commit_replaces_partitions_with_snapshot_isolation(spark, table):
    table.commit(rows(spark, "old", -1, 2), marks={"run": 1})
    before_df = table.read()
    table.commit(
        rows(spark, "new", 2),
        drop=lambda partition: partition["group"] == 2,
        marks={"run": 2},
    )
    assert_rows_equal(before_df, [(-1, "old"), (2, "old")])
    assert_rows_equal(table.read(), [(-1, "old"), (2, "new")])
    assert table.marks == {"run": 2}


def test_failed_write_leaves_data_and_commit_metadata_unchanged(spark, table):
    table.commit(rows(spark, "old", 1), marks={"run": 1})
    failing_df = rows(spark, "new", 1, 2).withColumn(
        "label", F.expr("if(group = 2, raise_error('disk full'), label)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.commit(failing_df, drop=every_part, marks={"run": 2})
    assert_rows_equal(table.read(), [(1, "old")])
    assert table.marks == {"run": 1}


def test_empty_table_preserves_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(rows(spark, "none", 1).limit(0))
    assert table.exists and table.read().dtypes == [
        ("group", "int"),
        ("label", "string"),
    ]


def test_vacuum_deletes_only_partitions_written_by_the_current_run(
    spark, table, monkeypatch
):
    table.commit(rows(spark, "earlier run", 1))
    monkeypatch.setattr(filesystem, "MADE_IN_THIS_RUN", set())
    reopened_table = StoredTable(spark, table.path, ["group"])
    reopened_table.commit(rows(spark, "this run", 2, 3))
    reopened_table.commit(drop=lambda partition: partition["group"] < 3)
    skipped_dirs = StoredTable(spark, table.path).vacuum()
    assert [Path(path).name for path in skipped_dirs] == ["group=1"]
    assert sorted(path.name for path in Path(table.path).glob("*/group=*")) == [
        "group=1",
        "group=3",
    ]
    assert_rows_equal(reopened_table.read(), [(3, "this run")])


def test_externally_created_directories_are_never_deleted(spark, tmp_path):
    assert not FileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_work_cleans_up_only_data_materialized_in_its_scope(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    before_df = materialize(spark.range(1), "before")
    with scratch_work(spark):
        scratch_df = materialize(before_df, "inside")
        assert get_data_dir(scratch_df).exists()
    after_df = materialize(before_df, "after")
    assert [get_data_dir(df).exists() for df in (before_df, scratch_df, after_df)] == [
        True,
        False,
        True,
    ]


def test_work_folder_uses_checkpoint_dir_on_a_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert work_folder(configured_session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=cluster_context, conf={}), "job")
