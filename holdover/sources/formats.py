"""Record formats for reading a version's files.

Each format has its own schema and options, so one application can use several sources without
changing its configuration. Schemas are always explicit because a snapshot may be empty.

Formats take a DataFrame of files with an absolute ``directory``, a relative ``path`` and a ``length``.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdover.frames import as_schema, create_local_df
from holdover.functions.records import parse_key_value_lines
from holdover.sources.scans import validated_file_pages, scan_files
from holdover.sources.small_files import (
    MAX_SMALL_BYTES,
    Decoder,
    parquet_decoder,
    text_decoder,
)
from holdover.storage.filesystem import escape_glob

HADOOP_BYTES_PER_TASK = 128 << 20
HADOOP_INPUT = "org.apache.hadoop.mapreduce.lib.input"
FILE_INPUT = "mapreduce.input.fileinputformat"

# Maps Hadoop input formats to their Combine variants, which use the same record reader for many files per split.
COMBINING_FORMATS = {
    f"{HADOOP_INPUT}.SequenceFileInputFormat": f"{HADOOP_INPUT}.CombineSequenceFileInputFormat",
    f"{HADOOP_INPUT}.TextInputFormat": f"{HADOOP_INPUT}.CombineTextInputFormat",
}

# Maps primitive Hadoop Writable classes to the Spark encoders for their values.
WRITABLE_ENCODERS = {
    "org.apache.hadoop.io.BooleanWritable": "BOOLEAN",
    "org.apache.hadoop.io.BytesWritable": "BINARY",
    "org.apache.hadoop.io.DoubleWritable": "DOUBLE",
    "org.apache.hadoop.io.FloatWritable": "FLOAT",
    "org.apache.hadoop.io.IntWritable": "INT",
    "org.apache.hadoop.io.LongWritable": "LONG",
    "org.apache.hadoop.io.NullWritable": "STRING",
    "org.apache.hadoop.io.Text": "STRING",
}


class RecordFormat(Protocol):
    def read(self, files: DataFrame) -> DataFrame:
        """Read all records, including duplicates. With no files, return an empty DataFrame with the same schema."""


@dataclass(frozen=True)
class SparkFormat:
    """Any file format supported by ``spark.read``, such as Parquet, ORC, CSV or JSON."""

    name: str
    schema: StructType | str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, files: DataFrame, keep: Sequence[str] = (), skip_first: bool = False
    ) -> DataFrame:
        """Read records, copying the ``keep`` columns of ``files`` onto each. ``skip_first`` drops headers."""
        reader = files.sparkSession.read.format(self.name).options(**self.options)
        schema = as_schema(self.schema)
        decoder = self._decoder(files.sparkSession, schema, skip_first)
        return scan_files(reader, schema, files, keep, skip_first, decoder)

    def _decoder(
        self, spark: SparkSession, schema: StructType, skip_first: bool
    ) -> Decoder | None:
        """Return a small-file decoder, or None if the format, options or settings require Spark's reader."""
        if spark.conf.get("spark.sql.files.ignoreCorruptFiles").lower() == "true":
            return None
        if self.name == "text" and schema.simpleString() == "struct<value:string>":
            custom_codecs = spark._jsc.hadoopConfiguration().get(
                "io.compression.codecs"
            )
            if (
                not custom_codecs
                and self.options.keys() <= {"lineSep"}
                and all(self.options.values())
            ):
                return text_decoder(self.options.get("lineSep"), skip_first)
        if self.name == "parquet" and not self.options and not skip_first:
            if not any(column.metadata for column in schema):
                return parquet_decoder(schema)
        return None


@dataclass(frozen=True)
class TextLines:
    """Text format with one ``value`` per line, or per record terminated by ``delimiter``.

    Compressed files are decompressed, a leading byte order mark is dropped, and invalid UTF-8
    becomes U+FFFD. With ``header``, the first line of each file is skipped.
    """

    delimiter: str | None = None
    header: bool = False

    def read(self, files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        options = {} if self.delimiter is None else {"lineSep": self.delimiter}
        lines = SparkFormat("text", "value string", options).read(
            files, keep, self.header
        )
        return lines.withColumn("value", F.make_valid_utf8("value"))


@dataclass(frozen=True)
class KeyValueText:
    """Like :class:`TextLines`, but splits each record into ``key`` and ``value`` at the first ``separator``."""

    separator: str = "\t"
    delimiter: str | None = None

    def read(self, files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return parse_key_value_lines(
            TextLines(self.delimiter).read(files, keep), self.separator
        )


@dataclass(frozen=True)
class HadoopFormat:
    """Key-value format backed by any ``mapreduce`` input format on the classpath.

    ``schema`` defines the key and value columns, and ``conf`` applies only to this source.
    Pairs of primitive Writables stay in the JVM. Other types, such as maps, go through Python workers.
    Small SequenceFiles and text files are combined into splits, since each split copies the configuration.
    """

    input_format: str
    key_class: str
    value_class: str
    schema: StructType | str
    conf: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def sequence_files(
        cls, key_class: str, value_class: str, schema: StructType | str
    ) -> "HadoopFormat":
        return cls(
            f"{HADOOP_INPUT}.SequenceFileInputFormat", key_class, value_class, schema
        )

    def read(self, files: DataFrame) -> DataFrame:
        spark = files.sparkSession
        scans = []
        total_bytes = 0
        for page in validated_file_pages(files):
            total_bytes += sum(file.published_length for file in page)
            # Skip zero-byte files, which break formats that expect a file header.
            scans += self._page_scans(
                spark, [file for file in page if file.published_length]
            )
        if not scans:
            return create_local_df(spark, [], self.schema)
        n_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // HADOOP_BYTES_PER_TASK
        )
        return reduce(DataFrame.union, scans).coalesce(n_partitions)

    def _page_scans(self, spark: SparkSession, page: list[Row]) -> Iterator[DataFrame]:
        small_files = [
            file for file in page if file.published_length <= MAX_SMALL_BYTES
        ]
        parallelism = spark.sparkContext.defaultParallelism
        if (
            self.input_format in COMBINING_FORMATS
            and len(small_files) > parallelism
            and not _skips_bad_splits(spark)
        ):
            file_sizes = [file.published_length for file in small_files]
            # Keep the split size at least as large as the largest of these files so that none spans splits.
            split_bytes = max(
                min(sum(file_sizes) // parallelism, HADOOP_BYTES_PER_TASK),
                max(file_sizes),
            )
            split_sizes = {
                "maxsize": split_bytes,
                "minsize.per.node": 0,
                "minsize.per.rack": 0,
            }
            split_conf = {
                f"{FILE_INPUT}.split.{name}": str(size)
                for name, size in split_sizes.items()
            }
            combine_format = replace(
                self,
                input_format=COMBINING_FORMATS[self.input_format],
                conf={**split_conf, **self.conf},
            )
            yield combine_format._scan(spark, small_files)
            page = [file for file in page if file.published_length > MAX_SMALL_BYTES]
        if page:
            yield self._scan(spark, page)

    def _scan(self, spark: SparkSession, page: list[Row]) -> DataFrame:
        input_paths = ",".join(
            re.sub(r"[\\,]", r"\\\g<0>", escape_glob(file.location)) for file in page
        )
        conf = {**self.conf, f"{FILE_INPUT}.inputdir": input_paths}
        schema = as_schema(self.schema)
        writables = [self.key_class, self.value_class]
        jvm = spark._jvm
        if not WRITABLE_ENCODERS.keys() >= set(writables):
            pairs = spark.sparkContext.newAPIHadoopRDD(
                self.input_format, *writables, conf=conf
            )
            return spark.createDataFrame(pairs, schema, verifySchema=False)

        job_conf = jvm.org.apache.hadoop.conf.Configuration(
            spark._jsc.hadoopConfiguration()
        )
        for name, value in conf.items():
            job_conf.set(name, value)
        pairs = spark._jsc.newAPIHadoopRDD(
            job_conf, *map(job_conf.getClassByName, [self.input_format, *writables])
        )
        # Unwrap the Writables with the same converter that PySpark uses before pickling.
        converter = jvm.org.apache.spark.api.python.WritableToJavaConverter(None)
        converted_rdd = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(
            pairs.rdd(), converter, converter
        )
        encoders = jvm.org.apache.spark.sql.Encoders
        encoder = encoders.tuple(
            *(getattr(encoders, WRITABLE_ENCODERS[name])() for name in writables)
        )
        df = DataFrame(
            spark._jsparkSession.createDataset(converted_rdd, encoder).toDF(), spark
        )
        return df.select(
            *(
                df[i].cast(column.dataType).alias(column.name)
                for i, column in enumerate(schema)
            )
        )


def _skips_bad_splits(spark: SparkSession) -> bool:
    """Check whether Spark skips the rest of a split, including valid files, after a corrupt or missing file."""
    conf = spark.sparkContext.getConf()
    return any(
        conf.get(f"spark.files.ignore{kind}Files", "false").lower() == "true"
        for kind in ("Corrupt", "Missing")
    )
