"""Utilities for any file system that the Spark application is configured to access."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from holdover.storage.statuses import status_reader

# URI schemes where uploads are atomic but renames are not.
OBJECT_STORES = {"gs", "s3", "s3a"}

# Folders created by the current application run. Only these may be deleted.
MADE_IN_THIS_RUN: set[str] = set()


def escape_glob(location: str) -> str:
    """Escape a literal path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


class FileSystem:
    """Wraps the Hadoop file system for a location, using the application's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._scheme = fs.getUri().getScheme()
        # Bypass the local ChecksumFileSystem, which hides and creates ".crc" files.
        is_checksum_fs = is_instance_of(
            self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        self._store = fs.getRawFileSystem() if is_checksum_fs else fs

    def qualified(self, location: str) -> str:
        """Return the fully qualified location, including its scheme."""
        return self._store.makeQualified(self._path(location)).toString()

    def behind_mounts(self, location: str) -> str:
        """Resolve a qualified location to a ``file:`` path through the ViewFS mount table.

        The location is returned unchanged if it has no such mapping, does not exist yet or contains nested mounts.
        """
        is_viewfs = is_instance_of(
            self._gateway, self._store, "org.apache.hadoop.fs.viewfs.ViewFileSystem"
        )
        if not is_viewfs or not self.exists(location):
            return location
        path = self._path(location)
        mounts = [
            mount.getMountedOnPath().toUri().getPath()
            for mount in self._store.getMountPoints()
        ]
        if any(
            mount.startswith(f"{path.toUri().getPath().rstrip('/')}/")
            for mount in mounts
        ):
            return location
        target = self._store.resolvePath(path).toString()
        return target if target.startswith("file:") else location

    def exists(self, location: str) -> bool:
        return self._store.exists(self._path(location))

    def make_folder(self, location: str) -> None:
        self._store.mkdirs(self._path(location))

    def set_mtime(self, location: str, mtime_ms: int) -> None:
        self._store.setTimes(self._path(location), mtime_ms, -1)

    def entries(self, folder: str) -> Iterator[tuple[str, bool, int, int]]:
        """Yield ``(name, is_dir, mtime_ms, length)`` for each entry, fetching the listing in pages."""
        statuses = self._store.listStatusIterator(self._path(folder))
        for name, is_dir, mtime_ms, length in status_reader(self._gateway).read(
            statuses
        ):
            if is_dir and self._scheme in OBJECT_STORES:
                # Object store folders have no modification time, so use that of the newest object inside.
                mtime_ms = max(
                    (
                        mtime_ms
                        for _, _, mtime_ms, _ in self.entries(f"{folder}/{name}")
                    ),
                    default=0,
                )
            yield name, is_dir, mtime_ms, 0 if is_dir else length

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._store.getContentSummary(self._path(folder)).getLength()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under a folder that match a glob pattern, relative to that folder."""
        depth = pattern.count("/") + 1
        matches = self._store.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        MADE_IN_THIS_RUN.discard(source)

    def read_json(self, location: str) -> Any:
        """Read a document written by :meth:`write_json`, or return None if it does not exist."""
        if not self.exists(location):
            return None
        stream = self._store.open(self._path(location))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, location: str, document: Any) -> None:
        """Write a small JSON document atomically, so readers never see a partial write."""
        target = self._path(location)
        if self._scheme in OBJECT_STORES:
            self._write(target, document)
            return
        folder, _, name = location.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        self._write(temp_path, document)
        if not self._store.rename(temp_path, target):
            # Unlike a local file system, HDFS needs an explicit option to overwrite on rename.
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            self._jvm.org.apache.hadoop.fs.FileUtil.rename(
                self._store, temp_path, target, options
            )

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Register and return a unique folder path under ``parent``. Only these folders can be discarded."""
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        MADE_IN_THIS_RUN.add(folder)
        return folder

    def discard(self, folder: str, subpath: str = "") -> bool:
        """Delete a folder from :meth:`new_folder`, or a subpath of it, and return whether it was deleted.

        Any other path is ignored, so data that predates this run cannot be lost.
        """
        if folder not in MADE_IN_THIS_RUN:
            return False
        self._store.delete(self._path(f"{folder}/{subpath}"), True)
        if not subpath:
            MADE_IN_THIS_RUN.remove(folder)
        return True

    def _write(self, path: JavaObject, document: Any) -> None:
        stream = self._store.create(path)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
