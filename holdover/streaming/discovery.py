"""Discover new versions of a watched directory by listing it and applying the admission rules."""

import itertools
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdover.functions.clock import time_of
from holdover.functions.paths import PathFilter, is_top_level, not_hidden
from holdover.operators.admission import classify_entries
from holdover.sources.listing import Lister, single_directory_df
from holdover.streaming.checkpoint import Version, WatchCheckpoint

MAX_BROADCAST_PATHS = 1_000
PATHS_PER_TASK = 100_000


class ListingError(OSError):
    """The watched directory, or a new folder in it, could not be listed."""


@dataclass(frozen=True)
class Discovery:
    """Runs a tick's file discovery jobs. Entries stay on the executors; only per-version counts are collected."""

    spark: SparkSession
    state: WatchCheckpoint
    directory: str
    lister: Lister
    accept: PathFilter

    def new_versions(
        self, first_tick: int, last_tick: int
    ) -> tuple[list[Version], int]:
        """Write a manifest of the entries admitted from ``first_tick`` onward.

        Returns the new versions and the tick through which they are final. That is ``last_tick``,
        unless an entry's admission depends on a version discovered in this call.
        """
        with ExitStack() as cleanup:

            def persist_scoped(listing_df: DataFrame) -> DataFrame:
                cleanup.callback(listing_df.unpersist)
                return listing_df.persist()

            candidates_df = persist_scoped(self._candidates(first_tick, last_tick))
            with _as_listing_error():
                # A single task produced the listing, so one task can aggregate it without a shuffle.
                counts = _collect_version_counts(candidates_df.coalesce(1), held="held")
            new_ticks = [row.version for row in counts if row.n_entries]
            if not new_ticks:
                return [], last_tick
            if any(row.n_held for row in counts):
                last_tick = min(new_ticks)
            # Executor loss would re-run the listing, so only the stored manifest is authoritative from here on.
            folder = self.state.new_manifest()
            counts = self._store(
                folder,
                candidates_df.filter(
                    f"error IS NOT NULL OR NOT held AND version <= {last_tick}"
                ),
            )
            if n_folders := sum(row.n_folders for row in counts):
                nested_files_df = persist_scoped(
                    self._files_in_folders(self.state.read_manifests(folder), n_folders)
                )
                with _as_listing_error():
                    _collect_version_counts(nested_files_df)
                counts = self._store(folder, nested_files_df)
        return [
            Version(row.version, row.n_entries, row.n_files, folder) for row in counts
        ], last_tick

    def _list(self, directories_df: DataFrame) -> DataFrame:
        with _as_listing_error():
            return self.lister(directories_df)

    def _store(self, folder: str, entries_df: DataFrame) -> list[Row]:
        self.state.add_to_manifest(folder, entries_df)
        return _collect_version_counts(self.state.read_manifests(folder))

    def _candidates(self, first_tick: int, last_tick: int) -> DataFrame:
        """Return the entries admitted from ``first_tick`` through ``last_tick``, plus any listing errors.

        A path is tracked until its version expires. A modified entry of the latest version
        is flagged as ``held``, because its expiry tick is not known yet.
        """
        clock = self.state.clock
        oldest_ms = max(
            clock.cutoff_ms, clock.time_of(first_tick - clock.horizon_ticks)
        )
        listing_df = self._list(single_directory_df(self.spark, self.directory))
        entries_df = (
            self._with_remembered(
                listing_df.filter(f"error IS NOT NULL OR mtime_ms > {oldest_ms}")
            )
            .filter("taken_ms IS NULL OR mtime_ms > taken_ms")
            .withColumns(clock.columns(last_tick))
            .withColumn("visible_ms", time_of(f"greatest({first_tick}, forgotten_at)"))
        )
        return (
            classify_entries(
                entries_df,
                lambda name: not_hidden(name)
                & self.accept(F.coalesce(name, F.lit(""))),
            )
            .filter("error IS NOT NULL OR verdict = 'admitted'")
            .selectExpr(
                "*",
                "tick AS version",
                "taken_ms IS NOT NULL AND forgotten_at IS NULL AS held",
            )
        )

    def _with_remembered(self, listing_df: DataFrame) -> DataFrame:
        """Left-join the admission time and expiry tick of each tracked ``path``.

        Large path sets use a shuffle join, since a broadcast would collect them to the driver on every tick.
        """
        clock = self.state.clock
        versions = self.state.versions
        when_clauses = " ".join(
            f"WHEN {old.tick} THEN {new.tick + self.state.retained_ticks}L"
            for old, new in itertools.pairwise(versions)
        )
        admitted_df = self.state.manifest().filter(is_top_level())
        paths_df = admitted_df.selectExpr(
            "path",
            f"{clock.zero_ms} + version * {clock.slide_ms} AS taken_ms",
            (
                f"CASE version {when_clauses} END AS forgotten_at"
                if when_clauses
                else "bigint(NULL) AS forgotten_at"
            ),
        )
        if (
            n_paths := sum(version.n_entries for version in versions)
        ) <= MAX_BROADCAST_PATHS:
            return listing_df.join(F.broadcast(paths_df), "path", "left")
        partitioning = max(2, math.ceil(n_paths / PATHS_PER_TASK)), "path"
        return listing_df.repartition(*partitioning).join(
            paths_df.repartition(*partitioning).hint("shuffle_hash"), "path", "left"
        )

    def _files_in_folders(self, admitted_df: DataFrame, n_folders: int) -> DataFrame:
        location = F.concat(F.lit(f"{self.directory}/"), "path")
        dirs_df = admitted_df.filter("is_dir").select(
            "version", F.expr("path AS folder"), location.alias("directory")
        )
        listing_df = self._list(
            dirs_df.repartition(
                min(n_folders, self.spark.sparkContext.defaultParallelism), "folder"
            )
        )
        should_include = F.expr("error IS NOT NULL") | (
            F.expr("NOT is_dir") & not_hidden(F.col("path"))
        )
        return listing_df.filter(should_include).withColumn(
            "path", F.expr("folder || '/' || path")
        )


@contextmanager
def _as_listing_error() -> Iterator[None]:
    """Wrap listing failures so they affect only the current tick. State write failures are unwrapped and fatal."""
    try:
        yield
    except Exception as error:
        raise ListingError(str(error)) from error


def _collect_version_counts(entries_df: DataFrame, held: str = "false") -> list[Row]:
    """Collect per-version counts in version order. Raise :class:`ListingError` if any entry has an error."""
    counts_df = entries_df.groupBy("version").agg(
        F.expr(f"count_if(NOT {held} AND NOT contains(path, '/')) AS n_entries"),
        F.expr(f"count_if({held}) AS n_held"),
        F.expr("count_if(is_dir) AS n_folders"),
        F.expr("count_if(NOT is_dir) AS n_files"),
        F.expr("max(error) AS error"),
    )
    counts = counts_df.collect()
    for row in counts:
        if row.error is not None:
            raise ListingError(row.error)
    return sorted(counts, key=lambda row: row.version)
