"""Publish a table to a directory atomically.

Files written one at a time can span a tick boundary, in which case the later files supersede the
earlier ones. Writing to a hidden staging folder and renaming it makes all files visible at once.
Object stores rename by copying, so this guarantee requires a file system with atomic directory renames.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdover.schedule import wall_clock_ms
from holdover.storage.filesystem import FileSystem


class Draft:
    """Data staged in the target directory under a hidden name that watchers ignore."""

    def __init__(
        self,
        df: DataFrame,
        directory: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self._directory = directory
        self._files = FileSystem(df.sparkSession, directory)
        self._folder = self._files.new_folder(directory, ".draft-")
        df.write.format(file_format).options(**(options or {})).save(self._folder)

    def publish(self, name: str, at_ms: int | None = None) -> str:
        """Rename the staging folder to ``name``, which must not exist yet, and return its location.

        The folder's modification time is set to ``at_ms`` (default: now), so that a slow write
        does not leave it too old to be admitted.
        """
        target = f"{self._directory}/{name}"
        self._files.set_mtime(self._folder, wall_clock_ms() if at_ms is None else at_ms)
        self._files.move(self._folder, target)
        return target
