"""Queries that run the corpus operators with production settings on a folder of ``<table>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.llm import (
    chat,
    decontamination,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
    urls,
)
from holdover.llm.corpus import stored, text_or_empty
from holdover.llm.postings import PositionalIndex
from holdover.llm.token_files import write_token_files
from holdover.llm.tokenizing import TextEncoder
from holdover.storage.filesystem import escape_glob
from holdover.storage.workspace import work_folder

REPEAT_SEARCH_CONFIG = substrings.RepeatSearchConfig(min_length=400)
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=4, max_distance=4)
MIX_BUDGET = mixing.MixBudget(scale=1.5, max_epochs=2)
MIX_WEIGHTS = (3, 1, 2)
BENCHMARK_WINDOW_WORDS = 10
BENCHMARK_SLOP = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
URL_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(sf_dir)}/{table_name}.parquet")


def prose_weight() -> Column:
    """Return a sampling weight that is 1 for plain prose and halves when markup symbols are 5% of the text."""
    n_symbols = F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]"))
    return 1 / (1 + 20.0 * n_symbols / (F.octet_length(text_or_empty()) + 1.0))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a hash of the remaining text."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), REPEAT_SEARCH_CONFIG
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SIMHASH_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, sf_dir, "documents")
    planned = mixing.plan_mix(
        docs, mixing.cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, prose_weight()
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, with a summary of the matched items."""
    index = PositionalIndex.build(
        read_table(spark, sf_dir, "documents"), work_folder(spark, "postings")
    )
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.build_contamination_report(
        index, benchmark, BENCHMARK_WINDOW_WORDS, BENCHMARK_SLOP
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the labels of the 20% holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to a model trained on the labelled URLs."""
    classified = urls.classify_urls(
        read_table(spark, sf_dir, "pages"), urls.fit_url_model(labelled_urls), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text with a valid role sequence, and report the edits applied."""
    return chat.format_chats(read_table(spark, sf_dir, "conversations"))


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return the manifest from :func:`build_token_manifest`."""
    return build_token_manifest(
        read_table(spark, sf_dir, "documents"), work_folder(spark, "tokens")
    )


def load_text_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the encoder for :data:`TOKENIZER_FILE`. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )


def build_token_manifest(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to get each document's offset, token count and checksum."""
    token_files = write_token_files(docs, output_dir, load_text_encoder(tokenizer_dir))
    return token_files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the base rules and the isolation forest."""
    doc_stats = quality.add_rule_statistics(read_table(spark, sf_dir, "documents"))
    doc_stats = stored(
        doc_stats.select("doc_id", *quality.STATISTIC_COLUMNS), "rule-statistics"
    )
    classified = quality.classify_quality(
        doc_stats, quality.fit_quality(doc_stats, read_table(spark, sf_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")
