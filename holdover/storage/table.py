"""Parquet tables with atomic commits, for jobs that must tolerate crashes and retries."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdover.frames import as_schema, create_local_df
from holdover.storage.filesystem import FileSystem, escape_glob

Part = Mapping[str, Any]
"""Metadata for one data folder: ``folder``, its commit tags, and its partition values (``n_bytes`` if unpartitioned)."""

PartFilter = Callable[[Part], bool]


def every_part(part: Part) -> bool:
    """Match every part of a table."""
    return True


class Staged(NamedTuple):
    """Parts that have been written but not committed."""

    schema: StructType
    parts: list[Part]

    def only(self, predicate: PartFilter) -> "Staged":
        return Staged(self.schema, list(filter(predicate, self.parts)))


class StoredTable:
    """A table of immutable Parquet folders, with a small index file listing the active ones.

    A commit writes new folders and then atomically replaces the index, so readers always see a
    consistent snapshot and a crashed writer leaves the table unchanged. ``marks`` hold the writer's
    progress markers and are updated in the same commit. Concurrent writers are not supported.

    ``partition_by`` must name non-null integer columns. ``schema`` is needed only to read a
    table that may not have been written yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._partition_by = list(partition_by)
        self._schema = schema
        self._files = FileSystem(spark, path)

    @property
    def exists(self) -> bool:
        """Whether a DataFrame, even an empty one, has ever been committed."""
        return self._index()["schema"] is not None

    @property
    def parts(self) -> list[Part]:
        return self._index()["parts"]

    @property
    def marks(self) -> dict[str, Any]:
        return self._index()["marks"]

    def read(self, predicate: PartFilter = every_part) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        index = self._index()
        if index["schema"] is None and self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = (
            StructType.fromJson(index["schema"])
            if index["schema"]
            else as_schema(self._schema)
        )
        folders = [
            f"{self.path}/{part['folder']}"
            for part in index["parts"]
            if predicate(part)
        ]
        if not folders:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.schema(
            StructType(list(schema)).add("_write", "string")
        )
        df = reader.option("basePath", self.path).parquet(*map(escape_glob, folders))
        return df.select(*(f"`{name}`" for name in schema.names))

    def files(self) -> DataFrame:
        """Return the partition values and ``length`` of each data file. The table must have at least one."""
        folders = [escape_glob(f"{self.path}/{part['folder']}") for part in self.parts]
        files_df = self._spark.read.format("binaryFile").load(
            folders, basePath=self.path
        )
        return files_df.select(*self._partition_by, "length")

    def stage(self, df: DataFrame) -> Staged:
        """Write rows without committing them, so that several commits can share one write."""
        return Staged(df.schema, self._write(df))

    def commit(
        self,
        data: DataFrame | Staged | None = None,
        *,
        drop: PartFilter | None = None,
        tags: Mapping[str, Any] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append ``data``, remove the existing parts matching ``drop`` and update ``marks``."""
        index = self._index()
        if drop is not None:
            index["dropped"] += [
                part["folder"] for part in index["parts"] if drop(part)
            ]
            index["parts"] = [part for part in index["parts"] if not drop(part)]
        if data is not None:
            staged = data if isinstance(data, Staged) else self.stage(data)
            index["parts"] += [{**(tags or {}), **part} for part in staged.parts]
            index["schema"] = staged.schema.toNullable().jsonValue()
        index["marks"].update(marks or {})
        self._files.write_json(f"{self.path}/_index.json", index)

    def vacuum(self) -> list[str]:
        """Delete dropped folders written by this application run, and return those from earlier runs.

        Call this only after readers of the previous snapshot have finished. The returned folders are
        no longer part of the table; the storage owner is responsible for deleting them.
        """
        index = self._index()
        active_write_dirs = {
            part["folder"].partition("/")[0] for part in index["parts"]
        }
        remaining_folders = []
        for folder in index["dropped"]:
            write_dir, _, partition_path = folder.partition("/")
            self._files.discard(
                f"{self.path}/{write_dir}",
                partition_path if write_dir in active_write_dirs else "",
            )
            if self._files.exists(f"{self.path}/{folder}"):
                remaining_folders.append(folder)
        if remaining_folders != index["dropped"]:
            self._files.write_json(
                f"{self.path}/_index.json", {**index, "dropped": remaining_folders}
            )
        return [f"{self.path}/{folder}" for folder in remaining_folders]

    def _index(self) -> dict[str, Any]:
        index = self._files.read_json(f"{self.path}/_index.json")
        return index or {"schema": None, "parts": [], "dropped": [], "marks": {}}

    def _write(self, df: DataFrame) -> list[Part]:
        target = self._files.new_folder(self.path, "_write=")
        write_dir = target.rpartition("/")[2]
        if not self._partition_by:
            df.write.parquet(target)
            return [{"folder": write_dir, "n_bytes": self._files.size(target)}]
        df.write.partitionBy(*self._partition_by).parquet(target)
        parts = []
        for partition_path in self._files.glob(
            target, "/".join(f"{name}=*" for name in self._partition_by)
        ):
            partition_spec = (
                segment.split("=") for segment in partition_path.split("/")
            )
            parts.append(
                {
                    "folder": f"{write_dir}/{partition_path}",
                    **{name: int(value) for name, value in partition_spec},
                }
            )
        return parts
