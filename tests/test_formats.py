import bz2
import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from holdover import (
    HadoopFormat,
    KeyValueText,
    MissingFileError,
    SparkFormat,
    TextLines,
)
from holdover.frames import create_local_df
from holdover.sources import formats, scans, small_files
from tests.support.directories import epoch_ms_at, set_mtime
from tests.support.frames import (
    assert_rows_equal,
    physical_plan,
    settings,
    collect_tuples,
)

HADOOP_INPUT = "org.apache.hadoop.mapreduce.lib.input"
TEXT = "org.apache.hadoop.io.Text"
LONG = "org.apache.hadoop.io.LongWritable"
OFFSETS_AND_LINES = HadoopFormat(
    f"{HADOOP_INPUT}.TextInputFormat", LONG, TEXT, "offset long, line string"
)
SPECIAL_CHAR_FILENAMES = [
    "a[1].txt",
    "{b,c}.txt",
    "d,e.txt",
    "f%20g.txt",
    "h +i.txt",
    "\u00fc*.txt",
    "j\\k.txt",
    "l=1#?.txt",
]
FILE_CORRUPTION_CASES = [
    (b"22", Path.unlink),
    (b"", Path.unlink),
    (b"22", lambda path: path.write_bytes(b"")),
    (b"22", lambda path: path.write_bytes(b"2")),
]


@pytest.fixture
def files(spark, tmp_path):
    """Return a helper that writes files and returns a manifest DataFrame listing them."""

    def write_files(contents: dict[str, bytes]):
        for name, content in contents.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content)
            set_mtime(tmp_path / name, epoch_ms_at(0))
        rows = [
            (f"file:{tmp_path}", name, len(content))
            for name, content in contents.items()
        ]
        return create_local_df(
            spark, rows, "directory string, path string, length long"
        )

    return write_files


def test_text_splits_on_any_line_ending_and_replaces_invalid_utf8(files):
    # The corrupted bytes are synthetic test data.
    manifest_df = files(
        {
            "a": b"\xef\xbb\xbfa\r\nb\rc\n\n\xff\xe4\xb8\xad",
            "b.gz": gzip.compress(b"g1\ng2\n"),
            "c": b"",
        }
    )
    assert_rows_equal(
        TextLines().read(manifest_df),
        [("a",), ("b",), ("c",), ("",), ("\ufffd\u4e2d",), ("g1",), ("g2",)],
    )


def test_source_options_are_isolated_and_do_not_modify_session_conf(spark, files):
    original_conf = spark.conf.getAll
    manifest_df = files({"a": b"k=v=w||x\ty\nz||"})
    custom_df = KeyValueText("=", "||").read(manifest_df)
    default_df = KeyValueText().read(manifest_df)
    assert_rows_equal(custom_df, [("k", "v=w"), ("x\ty\nz", "")])
    assert_rows_equal(default_df, [("k=v=w||x", "y"), ("z||", "")])
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit", [100, 3, 1])
def test_reads_exactly_the_manifest_files_for_any_page_size(files, monkeypatch, limit):
    monkeypatch.setattr(scans, "FILES_PER_PAGE", limit)
    files({"a1.txt": b"look-alike", "b.txt": b"look-alike", "it's ${other}": b"other"})
    manifest_df = files(
        {name: name.encode() for name in [*SPECIAL_CHAR_FILENAMES, "folder/inside"]}
    )
    expected = [(name,) for name in [*SPECIAL_CHAR_FILENAMES, "folder/inside"]]
    assert_rows_equal(TextLines().read(manifest_df), expected)
    assert_rows_equal(
        TextLines().read(manifest_df, keep=["path"]), [row * 2 for row in expected]
    )
    assert_rows_equal(OFFSETS_AND_LINES.read(manifest_df).select("line"), expected)


@pytest.mark.parametrize("record_format", [TextLines(), OFFSETS_AND_LINES])
@pytest.mark.parametrize("files_per_page", [100, 1])
def test_missing_or_truncated_file_raises(
    files, tmp_path, monkeypatch, record_format, files_per_page
):
    monkeypatch.setattr(scans, "FILES_PER_PAGE", files_per_page)
    for content, corrupt_file in FILE_CORRUPTION_CASES:
        manifest_df = files({"kept": b"1", "lost": content})
        corrupt_file(tmp_path / "lost")
        with pytest.raises(MissingFileError, match="lost"):
            record_format.read(manifest_df)


@pytest.mark.parametrize("n_files", [1000, 1001])
def test_version_with_many_files_is_read_and_validated(files, tmp_path, n_files):
    # The corrupted archive is synthetic test data.
    files({"foreign.gz": b"not gzip"})
    valid_files_df = files({str(i): b"line" for i in range(n_files - 1)})
    assert (
        TextLines().read(valid_files_df.union(files({"last": b"line"}))).count()
        == n_files
    )
    for content, corrupt_file in FILE_CORRUPTION_CASES[1:3]:
        manifest_df = valid_files_df.union(files({"last": content}))
        corrupt_file(tmp_path / "last")
        with pytest.raises(MissingFileError, match="last"):
            TextLines().read(manifest_df)


def test_files_outside_manifest_are_not_opened(spark, files, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "FILES_PER_PAGE", 1)
    spark.range(1, numPartitions=1).write.parquet(str(tmp_path / "written"))
    data = next((tmp_path / "written").glob("part-*")).read_bytes()
    files({"notes": b"not Parquet"})
    records_df = SparkFormat("parquet", "id long").read(files({"a": data, "b": data}))
    files({"late": data})
    assert_rows_equal(records_df, [(0,), (0,)])


def test_version_of_zero_byte_files_is_empty(files, monkeypatch):
    monkeypatch.setattr(scans, "FILES_PER_PAGE", 1)
    files({"other": b"other"})
    assert TextLines().read(files({"a": b"", "b": b""})).isEmpty()


def test_header_option_skips_only_first_line_even_when_file_is_split(spark, files):
    manifest_df = files(
        {"long": b"header\n" * 500, "blank first": b"\nheader\n", "only": b"header"}
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(
        spark,
        {**small_partition_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        counts_df = (
            TextLines(header=True)
            .read(manifest_df, keep=["path"])
            .groupBy("path")
            .count()
        )
        assert_rows_equal(counts_df, [("long", 499), ("blank first", 1)])


@pytest.mark.parametrize("name", ["parquet", "orc", "json", "csv"])
def test_spark_formats_round_trip_and_accept_zero_byte_files(
    spark, files, tmp_path, name
):
    schema = "id long, label string"
    rows = [(1, "a"), (1, "a"), (2, None)]
    create_local_df(spark, rows, schema).coalesce(1).write.format(name).save(
        str(tmp_path / "written")
    )
    manifest_df = files(
        {"data": next((tmp_path / "written").glob("part-*")).read_bytes(), "blank": b""}
    )
    record_format = SparkFormat(name, schema)
    assert_rows_equal(record_format.read(manifest_df), rows)
    assert (
        record_format.read(manifest_df.limit(0)).schema
        == record_format.read(manifest_df).schema
    )


def test_sequence_files_round_trip(spark, files, tmp_path):
    spark.sparkContext.parallelize(
        [(2**40, "a"), (-(2**40), "b")], 1
    ).saveAsSequenceFile(str(tmp_path / "written"))
    manifest_df = files(
        {"data": (tmp_path / "written" / "part-00000").read_bytes(), "blank": b""}
    )
    record_format = HadoopFormat.sequence_files(LONG, TEXT, "key long, value string")
    assert_rows_equal(record_format.read(manifest_df), [(2**40, "a"), (-(2**40), "b")])
    assert record_format.read(manifest_df.limit(0)).dtypes == [
        ("key", "bigint"),
        ("value", "string"),
    ]


@pytest.mark.parametrize(
    ("writable", "data_type", "values"),
    [
        ("BooleanWritable", "boolean", [True, False]),
        ("BytesWritable", "binary", [b"\xff\x00 longer", b"short"]),
        ("DoubleWritable", "double", [0.5, -1e300]),
        ("IntWritable", "bigint", [1, -2]),
        ("NullWritable", "int", [None, None]),
        ("MapWritable", "map<string,int>", [{"a": 1}, {"b": 2}]),
    ],
)
def test_only_nested_hadoop_values_use_python_rdd(
    spark, files, tmp_path, writable, data_type, values
):
    pairs = dict(zip("ab", values, strict=True))
    spark.sparkContext.parallelize(list(pairs.items()), 1).saveAsSequenceFile(
        str(tmp_path / "written")
    )
    manifest_df = files({"data": (tmp_path / "written" / "part-00000").read_bytes()})
    schema = f"`the.key` string, value {data_type}"
    records_df = HadoopFormat.sequence_files(
        TEXT, f"org.apache.hadoop.io.{writable}", schema
    ).read(manifest_df)
    assert dict(records_df.collect()) == pairs
    assert records_df.dtypes == [("the.key", "string"), ("value", data_type)]
    assert ("ExistingRDD" in physical_plan(records_df)) == (writable == "MapWritable")


def count_hadoop_splits(df):
    rdd = df._jdf.queryExecution().toRdd()
    while not rdd.dependencies().isEmpty():
        rdd = rdd.dependencies().head().rdd()
    return rdd.getNumPartitions()


@pytest.mark.parametrize("codec", [None, "org.apache.hadoop.io.compress.DefaultCodec"])
def test_many_small_sequence_files_use_combined_splits_and_are_validated_on_executors(
    spark, files, tmp_path, monkeypatch, codec
):
    pairs = [(2**40, "a"), (2**40, "a"), (-(2**40), "\u4e2d")]
    parallelism = spark.sparkContext.defaultParallelism
    spark.sparkContext.parallelize(pairs, 1).saveAsSequenceFile(
        str(tmp_path / "written"), codec
    )
    data = (tmp_path / "written" / "part-00000").read_bytes()
    filenames = [
        "lost",
        *SPECIAL_CHAR_FILENAMES,
        *map(str, range(scans.MAX_NAMED_FILES + 4 * parallelism)),
    ]
    manifest_df = files({"blank": b"", **dict.fromkeys(filenames, data)})
    record_format = HadoopFormat.sequence_files(LONG, TEXT, "key long, value string")
    monkeypatch.delattr(scans, "load_page")
    records_df = record_format.read(manifest_df)
    assert_rows_equal(records_df, pairs * len(filenames))
    assert count_hadoop_splits(records_df) <= parallelism + 1
    for corrupt_file in (lambda path: path.write_bytes(data[:-1]), Path.unlink):
        corrupt_file(tmp_path / "lost")
        with pytest.raises(MissingFileError, match="lost"):
            record_format.read(manifest_df)


def test_combined_text_splits_preserve_per_file_offsets(spark, files, monkeypatch):
    monkeypatch.setattr(formats, "MAX_SMALL_BYTES", 1000)
    short_files = {
        str(i): b"a|||b" for i in range(2 * spark.sparkContext.defaultParallelism)
    }
    manifest_df = files(
        {
            **short_files,
            "bars": b"|" * 900,
            "packed.gz": gzip.compress(b"c||d"),
            "large": b"e" * 1001,
        }
    )
    record_format = replace(
        OFFSETS_AND_LINES, conf={"textinputformat.record.delimiter": "||"}
    )
    other_rows = [
        (0, "c"),
        (3, "d"),
        (0, "e" * 1001),
        *((offset, "") for offset in range(0, 900, 2)),
    ]
    assert_rows_equal(
        record_format.read(manifest_df),
        [(0, "a"), (3, "|b")] * len(short_files) + other_rows,
    )


def test_splits_are_not_combined_when_ignoring_corrupt_files(spark, files, monkeypatch):
    n_files = 3 * spark.sparkContext.defaultParallelism
    ignore_corrupt_conf = {"spark.files.ignoreCorruptFiles": "true"}
    manifest_df = files({str(i): b"line" for i in range(n_files)})
    assert count_hadoop_splits(OFFSETS_AND_LINES.read(manifest_df)) < n_files
    monkeypatch.setattr(spark.sparkContext, "getConf", lambda: ignore_corrupt_conf)
    assert count_hadoop_splits(OFFSETS_AND_LINES.read(manifest_df)) == n_files


def test_hadoop_conf_is_isolated_per_format(files):
    conf = {"mapreduce.input.keyvaluelinerecordreader.key.value.separator": ":"}
    record_format = HadoopFormat(
        f"{HADOOP_INPUT}.KeyValueTextInputFormat",
        TEXT,
        TEXT,
        "key string, value string",
        conf,
    )
    manifest_df = files({"a": b"k1:v1:z\nk2\n"})
    assert_rows_equal(record_format.read(manifest_df), [("k1", "v1:z"), ("k2", "")])
    assert_rows_equal(OFFSETS_AND_LINES.read(manifest_df), [(0, "k1:v1:z"), (8, "k2")])


@pytest.mark.parametrize(
    "record_format",
    [TextLines(), TextLines(header=True), TextLines("||"), TextLines("\n")],
)
def test_many_small_text_files_are_read_without_collecting_paths(
    files, monkeypatch, record_format
):
    # The corrupted bytes are synthetic test data.
    bom = b"\xef\xbb\xbf"
    texts = [
        b"",
        bom,
        bom + b"\n",
        bom + b"a\r\nb\rc\n\n\xff\xe4\xb8",
        b"a|||b||||\r\n||",
        b"\v\f\x1c\xc2\x85|",
    ]
    contents = {f"{i}{SPECIAL_CHAR_FILENAMES[i]}": text for i, text in enumerate(texts)}
    manifest_df = files(
        {
            **contents,
            **{f"{name}.gz": gzip.compress(text) for name, text in contents.items()},
            "0.gz": b"",
        }
    )
    expected = record_format.read(manifest_df, keep=["path", "length"]).collect()
    monkeypatch.setattr(scans, "MAX_NAMED_FILES", 3)
    monkeypatch.delattr(scans, "load_page")
    assert_rows_equal(
        record_format.read(manifest_df, keep=["path", "length"]), expected
    )


def test_large_files_and_non_gzip_archives_use_native_spark_reader(files, monkeypatch):
    monkeypatch.setattr(scans, "MAX_NAMED_FILES", 1)
    monkeypatch.setattr(small_files, "MAX_SMALL_BYTES", 100)
    lines_df = TextLines().read(
        files({"small": b"a", "large": b"b" * 101, "packed.bz2": bz2.compress(b"c")})
    )
    assert_rows_equal(lines_df, [("a",), ("b" * 101,), ("c",)])
    assert sorted(Path(uri).name for uri in lines_df.inputFiles()) == [
        "large",
        "packed.bz2",
    ]


def test_small_file_truncated_after_planning_raises(files, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "MAX_NAMED_FILES", 1)
    lines_df = TextLines().read(files({"kept": b"1", "lost": b"22"}))
    (tmp_path / "lost").write_bytes(b"2")
    with pytest.raises(Exception, match="lost has 1 of its 2 bytes"):
        lines_df.collect()


def test_many_small_parquet_files_use_small_file_reader_unless_schema_needs_conversion(
    spark, files, tmp_path, monkeypatch
):
    column_exprs = [
        "int(id) AS id",
        "if(id = 0, NULL, 1.25) AS price",
        "timestamp_ntz'1500-01-02 03:04:05.678901' AS changed_at",
        "slice(array('a', NULL), 1, int(id)) AS tags",
        "if(id = 1, NULL, named_struct('units', nullif(id, 2))) AS pack",
    ]
    source_df = spark.range(3, numPartitions=1).selectExpr(*column_exprs)
    source_df.selectExpr("'x' AS other", *source_df.columns[::-1]).write.parquet(
        str(tmp_path / "written")
    )
    data = next((tmp_path / "written").glob("part-*")).read_bytes()
    manifest_df = files({"blank": b"", **dict.fromkeys(SPECIAL_CHAR_FILENAMES, data)})
    record_format = SparkFormat("parquet", source_df.schema)
    expected = collect_tuples(record_format.read(manifest_df, keep=["path"]))
    monkeypatch.setattr(scans, "MAX_NAMED_FILES", 3)
    monkeypatch.setattr(small_files, "PARTS_PER_BATCH", 3)
    converted_df = SparkFormat("parquet", "ID long, added string").read(manifest_df)
    assert_rows_equal(
        converted_df, [(i, None) for i in range(3)] * len(SPECIAL_CHAR_FILENAMES)
    )
    monkeypatch.delattr(scans, "load_page")
    assert_rows_equal(record_format.read(manifest_df, keep=["path"]), expected)
    assert_rows_equal(record_format.read(manifest_df), [row[1:] for row in expected])
