"""Reports on feeds that publish text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.operators.changes import diff_line_counts
from holdover.operators.history import VERSION_KEY
from holdover.sources.tables import Tables


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published line of the text feeds, decoded, with its byte offset in the decompressed file."""
    tables = Tables(spark, data_dir)
    return tables.lines(tables.history("text")).select(
        "entry_id", "byte_offset", *VERSION_KEY, "value"
    )


def union_version_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each line's occurrences and distinct source files per version. Snapshots retain duplicates."""
    tables = Tables(spark, data_dir)
    return (
        tables.lines(tables.history("text", "blocklist"))
        .groupBy(*VERSION_KEY, "value")
        .agg(
            F.expr("count(*) AS n_copies"),
            F.expr("count(DISTINCT entry_id) AS n_files"),
        )
    )


def line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed in each version of a line-based feed, counting duplicates."""
    tables = Tables(spark, data_dir)
    history = tables.history("text", "blocklist", "pairs")
    return diff_line_counts(history, tables.lines(history))
