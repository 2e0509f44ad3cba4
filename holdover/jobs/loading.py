"""Load published CSV and JSON Lines files into a versioned table, quarantining invalid lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdover.functions.records import parse_csv, parse_json
from holdover.jobs.progress import (
    filter_unprocessed_rows,
    build_tick_markers,
    get_pending_feeds,
)
from holdover.operators.history import VERSION_KEY, History
from holdover.sources.directories import version_files
from holdover.sources.formats import TextLines
from holdover.storage.table import StoredTable

LINEAGE_COLUMNS = [*VERSION_KEY, "entry_id"]


@dataclass(frozen=True)
class RecordFormat:
    """A line reader paired with a parser that validates lines against a declared schema."""

    lines: TextLines
    parse: Callable[[DataFrame, str], DataFrame]


CSV_WITH_HEADER = RecordFormat(TextLines(header=True), parse_csv)
JSON_LINES = RecordFormat(TextLines(), parse_json)


class ValidatedTable:
    """Stores valid rows in ``records``, partitioned by feed and version, and invalid lines in ``quarantine``.

    The same schema applies to all versions, even if the producer adds or omits fields.
    """

    def __init__(
        self, spark: SparkSession, folder: str, record_format: RecordFormat, schema: str
    ):
        self._layout = record_format
        self._schema = schema
        self.records = StoredTable(spark, f"{folder}/records", VERSION_KEY)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def load(self, history: History, root: str | None = None) -> None:
        """Load the versions that are new since the last run from the directories under ``root``."""
        markers = build_tick_markers(get_pending_feeds(history, self.records).items())
        if not markers and self.records.exists:
            return
        files = filter_unprocessed_rows(
            history, version_files(history, root), self.records
        )
        parsed_df = self._layout.parse(
            self._layout.lines.read(files, keep=LINEAGE_COLUMNS), self._schema
        ).persist()
        try:
            # Commit the quarantine first, skipping rows already written by a run that later failed.
            invalid_df = filter_unprocessed_rows(
                history, parsed_df.filter("problem IS NOT NULL"), self.quarantine
            )
            self.quarantine.commit(
                invalid_df.select(*LINEAGE_COLUMNS, "problem", "raw_line"),
                marks=markers,
            )
            self.records.commit(
                parsed_df.filter("problem IS NULL").drop("problem", "raw_line"),
                marks=markers,
            )
        finally:
            parsed_df.unpersist()

    def read_all(self) -> DataFrame:
        """Return valid and quarantined rows. Quarantined rows have ``problem`` and ``raw_line`` set, and null fields."""
        return self.records.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
