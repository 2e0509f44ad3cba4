"""Prepare a training corpus: filter toxic text, deduplicate, decontaminate, mix sources and tokenize.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage
except the last returns rows of ``documents``, and each result is materialized before the next stage runs.

Run it as a job with ``spark-submit corpus_pipeline.py TABLES OUTPUT``; see :func:`prepare`.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdover.llm import decontamination, mixing, queries, simhash, toxicity
from holdover.llm.corpus import stored
from holdover.llm.queries import read_table
from holdover.llm.token_files import TokenFiles, write_token_files
from holdover.session import session_builder
from holdover.storage.filesystem import FileSystem, escape_glob
from holdover.storage.workspace import scratch_work, work_folder, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags. Empty documents are kept."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Repeated rows and empty texts also count as duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an exact word n-gram with a benchmark item. Empty documents are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, queries.BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Null counts as a separate source."""
    weights = mixing.cyclic_weights(queries.MIX_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET, queries.prose_weight())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared work directory and return each row's location, length and checksum."""
    return queries.build_token_manifest(docs, work_folder(spark, "tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to ``documents``.

    Extra columns are passed through to the last stage. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def prepare(spark: SparkSession, sf_dir: str, output: str) -> TokenFiles:
    """Like :func:`run`, but write each stage's documents and the token files under ``output``.

    ``progress.json`` records the directory and row count of every completed stage, so a restarted
    job resumes after them. Each attempt writes to its own directory, so partial output is never
    read, and nothing is renamed or overwritten.
    """
    fs = FileSystem(spark, output)
    progress_file = f"{output}/progress.json"
    input_path = FileSystem(spark, sf_dir).qualified(sf_dir)
    progress = fs.read_json(progress_file) or {"tables": input_path, "stages": {}}
    if progress["tables"] != input_path:
        raise ValueError(
            f"{output} was made from {progress['tables']}, not from {input_path}"
        )

    *filter_stages, (final_stage_name, _) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    completed_stages = progress["stages"]
    attempt_id = uuid.uuid4().hex

    def mark_completed(name: str, df: DataFrame) -> None:
        completed_stages[name] = {
            "folder": f"{name}-{attempt_id}",
            "n_rows": df.count(),
        }
        fs.write_json(progress_file, progress)

    for name, stage in filter_stages:
        if name not in completed_stages:
            with scratch_work(spark):
                mark_completed(
                    name,
                    write_and_read(
                        stage(spark, docs, sf_dir),
                        f"{output}/{name}-{attempt_id}",
                        "zstd",
                    ),
                )
        docs = spark.read.parquet(
            escape_glob(f"{output}/{completed_stages[name]['folder']}")
        )
    if final_stage_name not in completed_stages:
        write_token_files(
            docs,
            f"{output}/{final_stage_name}-{attempt_id}",
            queries.load_text_encoder(),
        )
        mark_completed(final_stage_name, docs)
    return TokenFiles(spark, f"{output}/{completed_stages[final_stage_name]['folder']}")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, mix and tokenize a corpus, and print the tokens' folder."
    )
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where the results go; name it again to resume")
    arguments = parser.parse_args()
    with session_builder("corpus-pipeline").getOrCreate() as spark:
        print(prepare(spark, arguments.tables, arguments.output).folder)


if __name__ == "__main__":
    main()
