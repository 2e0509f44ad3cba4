"""Helpers for moving small, bounded amounts of metadata between DataFrames and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdover.storage.workspace import materialize

MAX_LOCAL_ROWS = 20_000


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the optimizer knows its size."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_longs(values: Iterable[int]) -> Column:
    """Explode a literal array of longs, repeating each input row once per value."""
    return F.expr(
        f"explode(cast(array({', '.join(f'{value:d}L' for value in values)}) AS array<long>))"
    )


def pinned(rows: DataFrame, name: str) -> DataFrame:
    """Eagerly materialize a DataFrame: as a local relation if small, otherwise in the shared work directory."""
    collected = rows.limit(MAX_LOCAL_ROWS + 1).collect()
    if len(collected) > MAX_LOCAL_ROWS:
        return materialize(rows, name)
    return create_local_df(rows.sparkSession, collected, rows.schema)
