"""Reports on which directory entries were admitted and when, and why others were skipped."""

from pyspark.sql import DataFrame, SparkSession

from holdover.functions.paths import suffix_filter, not_dot_file, not_hidden
from holdover.operators import arrivals, publications
from holdover.sources.tables import Tables

CANDIDATE_REMEMBER_S = (60, 600, 3_600, 7_200, 21_600, 86_400)
CANDIDATE_SLIDES_MS = (10_000, 60_000, 300_000, 900_000, 3_600_000)


def assign_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each arrival to a tick. An arrival exactly on a tick boundary belongs to that tick."""
    return arrivals.compute_due_ticks(Tables(spark, data_dir).history())


def admission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each listed entry was admitted or skipped, to help troubleshoot missing files."""
    return arrivals.verdicts(Tables(spark, data_dir).history())


def path_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admissions when skipping only dot files, skipping all hidden names, and filtering by suffix."""
    filters = {
        "default": not_dot_file,
        "strict": not_hidden,
        "custom": suffix_filter(".parquet", ".txt"),
    }
    return arrivals.compare_admission_filters(
        Tables(spark, data_dir).history(), filters
    )


def new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries that predate their watcher, and whether disabling the start cutoff loads them."""
    return arrivals.find_pre_existing_entries(Tables(spark, data_dir).history())


def defer_future_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report future-dated entries (e.g. from producer clock skew) and how long each is deferred."""
    return arrivals.find_deferred_entries(Tables(spark, data_dir).history())


def drop_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving entries and whether they were still within the remember duration."""
    return arrivals.find_late_entries(Tables(spark, data_dir).history())


def remember_duration_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admitted and dropped entries for remember durations from a minute to a day, for tuning."""
    outcomes = arrivals.sweep_setting(
        Tables(spark, data_dir).history(), "min_remember_s", CANDIDATE_REMEMBER_S
    )
    return outcomes.withColumnRenamed("min_remember_s", "remember_s").drop(
        "total_wait_ms"
    )


def interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate tick intervals. Shorter ones reduce latency but split exports more often."""
    return arrivals.sweep_setting(
        Tables(spark, data_dir).history(), "slide_ms", CANDIDATE_SLIDES_MS
    )


def directory_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directories moved in as a single publication, and how much of their content is read."""
    return publications.find_admitted_folders(Tables(spark, data_dir).history())


def empty_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-byte files, which produce an empty snapshot when published on their own."""
    return publications.find_empty_files(Tables(spark, data_dir).history())


def partial_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exports named ``<export>-chunk-<number>`` that consumers received only partially."""
    return publications.find_non_atomic_exports(
        Tables(spark, data_dir).history(), "-chunk-"
    )


def mutated_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published files that were touched or deleted, and whether anything still depended on them."""
    tables = Tables(spark, data_dir)
    return publications.find_mutated_files(
        tables.history(), tables.read("entry_changes")
    )
