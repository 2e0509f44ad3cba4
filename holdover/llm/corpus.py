"""DataFrame helpers shared by the corpus operators."""

import json
import pickle
import string
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.operators.joins import (
    duplicate_row_salt_expr,
    estimate_input_bytes,
    lookup,
)
from holdover.storage.workspace import scratch_work, work_folder, write_and_read

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["doc", "variant"]

SMALL_INPUT_BYTES_PER_CORE = 4 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key() -> list[Column]:
    """Return the non-null :data:`DOCUMENT_KEY` columns, which distinguish different texts with the same ``doc_id``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
        F.xxhash64(F.isnull("doc_id"), text_or_empty()).alias("variant"),
    ]


def join_documents(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join each document's ``doc_id`` and ``text`` to a lookup table with one row per document key."""
    keyed = docs.select("doc_id", "text", *document_key())
    return lookup(
        keyed,
        lookup_df,
        DOCUMENT_KEY,
        how,
        spread_by=duplicate_row_salt_expr("variant"),
        census=keyed.select("doc"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded there."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, which executors may not have installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its file splits to use all cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if estimate_input_bytes(rows) < n_cores * SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize an intermediate table in the shared work directory and clean up its shuffle files."""
    return _write(rows, work_folder(rows.sparkSession, name))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    path = work_folder(spark, name)
    with scratch_work(spark):
        return _write(compute(), path)


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null ids, other values and conflicting labels."""
    valid_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def _write(rows: DataFrame, path: str) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_read(rows, path, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
