"""Describing a watched directory with ``spark.holdover.*`` settings alone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdover.functions.paths import PathFilter
from holdover.schedule import Schedule
from holdover.sources.formats import (
    HadoopFormat,
    KeyValueText,
    RecordFormat,
    SparkFormat,
    TextLines,
)

PREFIX = "spark.holdover."
TEXT_FORMATS = {"text": TextLines, "pairs": KeyValueText}


class WatchSettings:
    """Watcher settings, accessed by unprefixed name. ``directory``, ``checkpoint`` and ``interval`` are required."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        if missing := [
            PREFIX + name
            for name in ("directory", "checkpoint", "interval")
            if self.get(name) is None
        ]:
            raise ValueError(
                f"these settings are needed to watch a directory: {', '.join(missing)}"
            )

    def __getitem__(self, name: str) -> str:
        if (value := self.get(name)) is None:
            raise ValueError(f"the setting {PREFIX}{name} is needed")
        return value

    def get(self, name: str, default: str | None = None) -> str | None:
        return self._settings.get(PREFIX + name, default)

    def schedule(self) -> Schedule:
        return Schedule.from_settings(self._settings)

    def path_filter(self) -> PathFilter:
        """Build a filter for names that match ``include`` but not ``exclude``. Both are unanchored Java regexes."""
        include = self.get("include", "")
        exclude = self.get("exclude")

        def accept(name: Column) -> Column:
            return name.rlike(include) & (
                F.lit(True) if exclude is None else ~name.rlike(exclude)
            )

        return accept

    def record_format(self) -> RecordFormat:
        """Build the record format from the Hadoop ``inputFormat`` if set, otherwise from ``format``.

        ``inputFormat`` requires ``keyClass`` and ``valueClass``. ``format`` is ``text`` (the default),
        ``pairs`` or a Spark format. All formats except ``text`` and ``pairs`` require a ``schema``.
        Each ``option.<name>`` is passed to the reader or to the input format's configuration.
        """
        prefix = f"{PREFIX}option."
        options = {
            key.removeprefix(prefix): value
            for key, value in self._settings.items()
            if key.startswith(prefix)
        }
        if input_format := self.get("inputFormat"):
            return HadoopFormat(
                input_format,
                self["keyClass"],
                self["valueClass"],
                self["schema"],
                options,
            )
        name = self.get("format", "text")
        return (
            TEXT_FORMATS[name](**options)
            if name in TEXT_FORMATS
            else SparkFormat(name, self["schema"], options)
        )
