"""Test splitting bytes into lines and parsing lines into records. All malformed input is synthetic."""

import gzip
from datetime import date
from unittest.mock import patch

from hypothesis import given
from hypothesis import strategies as st

from holdover.frames import create_local_df
from holdover.functions.records import parse_csv, parse_json
from holdover.sources import blobs
from tests.support.awkward import EdgeCaseGenerator
from tests.support.frames import assert_rows_equal
from tests.support.model import parse_csv_record, parse_json_record, lines_with_offsets

BYTE_FRAGMENTS = st.sampled_from(
    [
        b"a",
        b"bcdefghij",
        b"\n",
        b"\r",
        b"\r\n",
        b"\xef\xbb\xbf",
        b"\x0b",
        b"\xe2\x80\xa8",
        b"\xff",
    ]
)


def lines(spark, values):
    return create_local_df(spark, [(value,) for value in values], "value string")


@given(st.lists(BYTE_FRAGMENTS).map(b"".join), st.integers(4, 20), st.booleans())
def test_line_splitting_is_independent_of_chunk_boundaries(
    content, chunk_bytes, is_gzipped
):
    with patch.object(blobs, "CHUNK_BYTES", chunk_bytes):
        batches = list(
            blobs._split_file(
                gzip.compress(content) if is_gzipped else content, is_gzipped
            )
        )
    actual = [
        (offset, line.rstrip(b"\r\n").decode(errors="replace"))
        for batch in batches
        for offset, line in zip(*batch)
    ]
    assert actual == lines_with_offsets(content)


def test_gzip_file_spanning_multiple_chunks_is_fully_read(spark):
    rows = [(1, True, gzip.compress((b"x" * 99 + b"\n") * 100_000)), (2, False, b"y")]
    lines_df = blobs.text_lines(
        create_local_df(
            spark, rows, "id long, zipped boolean, content binary"
        ).coalesce(1)
    )
    totals_df = (
        lines_df.groupBy("id")
        .agg({"*": "count", "byte_offset": "max"})
        .select("id", "count(1)", "max(byte_offset)")
    )
    assert_rows_equal(totals_df, [(1, 100_000, 9_999_900), (2, 1, 0)])


def test_parse_csv_matches_reference_parser(spark):
    generator = EdgeCaseGenerator(seed=5)
    raw_lines = [generator.csv_line().decode() for _ in range(5_000)] + [
        'S,1,1,"' + 'long ""title"" ' * 50_000 + '"',
        " ",
    ]
    parsed_df = parse_csv(
        lines(spark, raw_lines),
        "sku string NOT NULL, price decimal(12,2), stock long, title string",
    )
    assert_rows_equal(parsed_df, [parse_csv_record(line) for line in raw_lines if line])
    assert {row.problem for row in parsed_df.select("problem").collect()} == {
        None,
        "shape",
        "sku",
        "price",
        "stock",
    }


def test_parse_csv_validates_other_types_by_casting(spark):
    parsed_df = parse_csv(
        lines(spark, ["2024-03-04,1.5", "soon,1", ",x"]), "day date, share double"
    )
    assert_rows_equal(
        parsed_df.drop("raw_line"),
        [(None, date(2024, 3, 4), 1.5), ("day", None, None), ("share", None, None)],
    )


def test_parse_json_matches_standard_library(spark):
    generator = EdgeCaseGenerator(seed=6)
    raw_lines = [generator.json_line().decode() for _ in range(5_000)]
    parsed_df = parse_json(
        lines(spark, raw_lines),
        "sku string NOT NULL, stock long, tags array<string>, depot string",
    )
    flagged_df = parsed_df.selectExpr(
        "problem IS NOT NULL", "sku", "stock", "tags", "depot", "raw_line"
    )
    assert_rows_equal(
        flagged_df, [parse_json_record(line) for line in raw_lines if line.strip(" \t")]
    )
    assert parsed_df.select("problem").distinct().count() == 6
