"""Shared streaming job logic: exactly-once batch commits, deduplication and buffering of early rows.

Each job runs in ``foreachBatch``, because a stream-static join does not pick up files added
to its static side. State is stored in Parquet rather than a state store. Without a watermark a
state store would hold every id in executor memory, and a watermark would drop late rows.
"""

import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdover.frames import create_local_df
from holdover.storage.table import Part, PartFilter, StoredTable, every_part

log = logging.getLogger(__name__)

# Compact a size tier once it has this many parts. Large parts are skipped, and small parts all share the lowest tier.
PARTS_PER_MERGE = 8
SMALL_PART_BYTES = 1 << 20
LARGE_PART_BYTES = 1 << 30


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


@dataclass(frozen=True)
class Batch:
    """A batch of rows with its event-time range (None if empty) and a snapshot of the clocks.

    The output of a ``provisional`` batch is replaced by the next batch that writes to the same table.
    """

    id: int
    rows: DataFrame
    first_ms: int | None
    last_ms: int | None
    clocks: Any
    provisional: bool = False

    def is_in(self, table: StoredTable) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.marks.get("batch", -1) >= self.id

    def commit(
        self,
        table: StoredTable,
        df: DataFrame,
        drop: PartFilter | None = None,
        **marks: Any,
    ) -> None:
        """Idempotently write this batch's output to the table."""

        def should_drop(part: Part) -> bool:
            return part.get("provisional") or (drop is not None and drop(part))

        if not self.is_in(table):
            # Vacuum is deferred so that parts replaced by the previous batch stay readable until now.
            table.vacuum()
            _compact_small_parts(table)
            tags = {
                "batch": self.id,
                "first_ms": self.first_ms,
                "last_ms": self.last_ms,
            }
            marks["batch"] = self.id
            table.commit(
                df,
                drop=should_drop,
                tags={**tags, "provisional": self.provisional},
                marks=marks,
            )


class ClockedJob(ABC):
    """A streaming job that buffers rows until their tick has run. It resumes from the state in ``folder``.

    A *step* unions new and buffered rows and persists which of them are due according to the clocks.
    Processing starts only after that commit, so a failed step is retried with the same rows and
    clocks. A step runs for each micro-batch, and whenever :meth:`settle` finds that a clock has advanced.

    If ``unique_by`` is set, rows are deduplicated on those columns before :meth:`process`. All processed
    keys are retained, unless ``max_disorder_ms`` bounds how far out of order rows can arrive.
    Older keys are then evicted, and a row that violates the bound fails the job.

    If ``follows_clocks`` is set, steps with no due rows are processed too. If ``previews_early_rows``
    is set, the buffered rows are also processed after each step, as a provisional batch.
    """

    time_column = "arrived_ms"
    unique_by: Sequence[str] = ()
    max_disorder_ms: float = math.inf
    follows_clocks = False
    previews_early_rows = False

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self._schema = schema
        self._inbox = self.table("inbox", partition_by=["is_due"])
        self._delivered = self.table("delivered")
        self._stepping = threading.Lock()

    @abstractmethod
    def read_clocks(self) -> Any:
        """Return the current clock state as JSON-serializable values."""

    @abstractmethod
    def mark_due(self, df: DataFrame, clocks: Any) -> DataFrame:
        """Add an ``is_due`` column and filter out rows that this job does not handle."""

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Process one batch. It may be retried after a crash, so write with :meth:`Batch.commit`."""

    def receive(self, df: DataFrame, clocks: Any) -> DataFrame:
        """Transform incoming rows before they are buffered and processed."""
        return df

    def start(
        self, stream: DataFrame, settle_every_s: float | None = 30, **trigger
    ) -> StreamingQuery:
        """Start the query. Spark runs no batches on an idle stream, so a timer also calls :meth:`settle`."""
        input_df = stream.select(*self._schema.names)
        query = start_foreach_batch(
            input_df, self._on_batch, f"{self.folder}/checkpoint", **trigger
        )
        if settle_every_s is not None:
            threading.Thread(
                target=self._keep_settling, args=(query, settle_every_s), daemon=True
            ).start()
        return query

    def drain(self, stream: DataFrame | None = None) -> Self:
        """Process all available rows that are due, then stop."""
        self.start(stream, settle_every_s=None, availableNow=True).awaitTermination()
        self.settle()
        return self

    def settle(self) -> Any:
        """Run a step if the clocks have advanced since the last one, and return the clock state."""
        with self._stepping:
            self._finish_step()
            clocks = self.read_clocks()
            if clocks != self._inbox.marks.get("clocks"):
                self._step(create_local_df(self.spark, [], self._schema), clocks)
            return clocks

    def early_rows(self) -> DataFrame:
        """Return the buffered rows that were not yet due at the last step."""
        return self._inbox.read(lambda part: not part["is_due"]).drop("is_due")

    def table(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", partition_by, schema)

    def _keep_settling(self, query: StreamingQuery, interval_s: float) -> None:
        time.sleep(interval_s)
        while query.isActive:
            try:
                self.settle()
            except Exception:
                log.exception("a step of %s failed, and will be repeated", self.folder)
            time.sleep(interval_s)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._stepping:
            self._finish_step()
            if batch_id > self._inbox.marks.get("source_batch", -1):
                self._step(batch_df, self.read_clocks(), source_batch=batch_id)

    def _step(self, new_df: DataFrame, clocks: Any, **marks: Any) -> None:
        df = self.receive(new_df, clocks)
        if self._inbox.exists:
            df = df.unionByName(self.early_rows())
        df = self.mark_due(df, clocks).withColumn("is_due", F.col("is_due").cast("int"))
        if self.unique_by:
            df = self._without_delivered(
                df.dropDuplicates(list(self.unique_by)), new_df
            )
        marks.update(
            step=self._inbox.marks.get("step", -1) + 1, clocks=clocks, is_open=True
        )
        self._inbox.commit(df, drop=every_part, marks=marks)
        self._finish_step()

    def _finish_step(self) -> None:
        marks = self._inbox.marks
        if not marks.get("is_open"):
            return
        due_df = self._inbox.read(lambda part: part["is_due"]).drop("is_due")
        batch = Batch(2 * marks["step"], due_df, *self._span(due_df), marks["clocks"])
        if batch.first_ms is not None or self.follows_clocks:
            self.process(batch)
        if batch.first_ms is not None and self.unique_by:
            self._remember(batch)
        if self.previews_early_rows and not all(
            part["is_due"] for part in self._inbox.parts
        ):
            early_df = self.early_rows()
            self.process(
                Batch(
                    batch.id + 1,
                    early_df,
                    *self._span(early_df),
                    batch.clocks,
                    provisional=True,
                )
            )
        self._inbox.commit(drop=lambda part: part["is_due"], marks={"is_open": False})
        self._inbox.vacuum()

    def _span(self, df: DataFrame) -> tuple[int | None, int | None]:
        return df.select(F.min(self.time_column), F.max(self.time_column)).first()

    def _without_delivered(self, df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Drop already processed rows. Duplicates share an event time, so only overlapping batches are scanned."""
        first_ms, last_ms = (
            self._span(new_df) if self._delivered.exists else (None, None)
        )
        if first_ms is None:
            return df
        if self.max_disorder_ms < math.inf and first_ms <= self._delivered.marks.get(
            "forgotten_ms", -math.inf
        ):
            raise ValueError(
                f"a row at {first_ms} is older than max_disorder_ms allows, and may be a repeat"
            )
        overlapping_df = self._delivered.read(
            lambda part: part["first_ms"] <= last_ms and first_ms <= part["last_ms"]
        )
        processed_df = overlapping_df.filter(
            F.col(self.time_column).between(first_ms, last_ms)
        )
        return df.join(
            processed_df.select(*self.unique_by), list(self.unique_by), "left_anti"
        )

    def _remember(self, batch: Batch) -> None:
        def is_expired(part: Part) -> bool:
            return part["last_ms"] < batch.first_ms - self.max_disorder_ms

        marks = {}
        if expired_times := [
            part["last_ms"] for part in self._delivered.parts if is_expired(part)
        ]:
            marks["forgotten_ms"] = max(
                *expired_times, self._delivered.marks.get("forgotten_ms", -math.inf)
            )
        batch.commit(
            self._delivered,
            batch.rows.select(*self.unique_by, self.time_column),
            is_expired,
            **marks,
        )


def _compact_small_parts(table: StoredTable) -> None:
    """Compact parts by size tier so the table's index and file count do not grow with the number of batches."""
    tiers = defaultdict(list)
    for part in table.parts:
        if part.get("n_bytes", math.inf) < LARGE_PART_BYTES and not part.get(
            "provisional"
        ):
            tiers[
                int(
                    math.log(
                        max(1, part["n_bytes"] / SMALL_PART_BYTES), PARTS_PER_MERGE
                    )
                )
            ].append(part)
    for parts in tiers.values():
        if len(parts) >= PARTS_PER_MERGE:
            times = [
                part[key]
                for part in parts
                for key in ("first_ms", "last_ms")
                if part.get(key) is not None
            ]
            tags = {
                **parts[-1],
                "first_ms": min(times, default=None),
                "last_ms": max(times, default=None),
            }
            table.commit(
                table.read(parts.__contains__).hint("rebalance"),
                drop=parts.__contains__,
                tags=tags,
            )
