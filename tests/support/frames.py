"""Helpers for building small test tables and comparing DataFrames with expected rows."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from holdover.plans import sql

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
FLAG = pa.bool_()
RECORD_KEY_COLUMNS = {"entry_id": LONG, "line_no": LONG}
TABLE_SCHEMAS = {
    "feeds": {
        "feed_id": LONG,
        "watched_dir": TEXT,
        "kind": TEXT,
        **dict.fromkeys(["zero_ms", "slide_ms", "last_tick", "start_ms"], LONG),
        "new_files_only": FLAG,
        **dict.fromkeys(["min_remember_s", "shared_remember_s"], LONG),
        **dict.fromkeys(["record_delimiter", "key_separator"], TEXT),
    },
    "outages": {
        "feed_id": LONG,
        "kind": TEXT,
        "from_ms": LONG,
        "to_ms": LONG,
        "cause": TEXT,
    },
    "dir_entries": {
        "entry_id": LONG,
        "feed_id": LONG,
        "path": TEXT,
        "is_dir": FLAG,
        **dict.fromkeys(["mtime_ms", "visible_ms", "length"], LONG),
    },
    "entry_changes": {"entry_id": LONG, "kind": TEXT, "at_ms": LONG},
    "raw_files": {"entry_id": LONG, "content": pa.binary()},
    "price_rows": {
        **RECORD_KEY_COLUMNS,
        **dict.fromkeys(["sku", "title", "category"], TEXT),
        "price": pa.decimal128(12, 2),
        "replaced_by": TEXT,
        "changed_at": pa.timestamp("us"),
        "tags": pa.list_(TEXT),
        "pack": pa.struct({"units": INT, "grams": INT}),
    },
    "range_rows": {
        **RECORD_KEY_COLUMNS,
        "first_address": LONG,
        "last_address": LONG,
        "area": TEXT,
    },
    "rule_rows": {
        **RECORD_KEY_COLUMNS,
        "prefix": TEXT,
        "min_qty": INT,
        "decision": TEXT,
    },
    "weight_rows": {**RECORD_KEY_COLUMNS, "feature": TEXT, "weight": pa.float64()},
    "requests": {
        **dict.fromkeys(
            ["request_id", "feed_id", "arrived_ms", "event_ms", "visitor_id"], LONG
        ),
        "sku": TEXT,
        "qty": INT,
        "channel": TEXT,
        "address": LONG,
        "route": TEXT,
        "accepted": FLAG,
    },
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a directory with one Parquet file. Omitted tables are empty and omitted fields are null."""
    for name in TABLE_SCHEMAS:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def add_rows(
    folder: Path | str, table_name: str, rows: list[dict], replace: bool = False
) -> None:
    """Atomically append a part file to a table, or overwrite its first part file if ``replace`` is set."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = 0 if replace else len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name])),
        table_dir / ".incoming",
    )
    (table_dir / ".incoming").replace(table_dir / f"part-{part_number}.parquet")


def read_rows(folder: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def query_with_ctes(folder: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs, such as ``price_records``."""
    return run_sql(folder, sql.common_ctes() + query)[1]


def collect_tuples(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df, expected) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual, expected = Counter(map(_to_hashable, collect_tuples(df))), Counter(
        map(_to_hashable, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_non_float_key)
        for rows in (actual - expected, expected - actual)
    )
    rows_match = len(extra) == len(missing) and all(map(_rows_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
