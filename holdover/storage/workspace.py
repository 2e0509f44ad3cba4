"""Working folders on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdover.storage.filesystem import FileSystem, escape_glob

_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared one that ``spark.checkpoint.dir`` names.

    Without that setting a temporary folder stands in, but only on a single machine.
    """
    return f"{_SCRATCH_FOLDER.get() or _get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_work(spark: SparkSession) -> Iterator[None]:
    """Place working folders created in this context under a scratch folder that is deleted on exit."""
    shared_folder = _get_shared_folder(spark)
    fs = FileSystem(spark, shared_folder)
    folder = fs.new_folder(shared_folder, "scratch-")
    token = _SCRATCH_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCRATCH_FOLDER.reset(token)
        fs.discard(folder)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a working folder and read it back.

    This truncates the lineage, tolerates executor loss, and gives downstream joins accurate
    size statistics.
    """
    return write_and_read(df, work_folder(df.sparkSession, name))


def write_and_read(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write to the given folder, which must not exist yet."""
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdover-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
