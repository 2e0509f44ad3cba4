"""Quality filtering: fixed rules on text statistics, and an isolation forest on the same statistics."""

from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.llm.batches import (
    ASCII_WHITESPACE,
    TokenizedTexts,
    count_per_segment,
    flatten_binary_array,
    byte_membership_mask,
    map_texts,
    split_words,
)
from holdover.llm.corpus import (
    clean_binary_labels,
    repartition_small_input,
    with_struct_fields,
)
from holdover.llm.forest import IsolationForest

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
]

# Isolation forest features as (numerator, denominator). Ratios avoid flagging a document just for its length.
# Duplicate lines are already reflected in the repeated words, so a separate ratio would double-count them.
RATIO_FEATURES = [
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_repeat_words", "n_words"),
]

# Thresholds are multiples of 1 / SCORE_STEPS, so calibration only needs a histogram of the scores.
SCORE_STEPS = 1000
UNCALIBRATED_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and isolation forest hyperparameters.

    Each tree is trained on ``rows_per_tree`` rows, so the training sample has at most
    ``n_trees * rows_per_tree`` rows. It is drawn from all documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 100
    rows_per_tree: int = 256
    seed: int = 0

    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityModel:
    rules: QualityRules
    forest: IsolationForest
    threshold: float


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add :data:`STATISTIC_COLUMNS`, computed over the full text in one pass without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on
    ``\\n``, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a trigram that occurs at least twice in the text. Null and empty texts get all
    zeros. Rows are processed independently, other columns are preserved, and empty input gives empty output.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTIC_COLUMNS)
    return with_struct_fields(
        repartition_small_input(docs),
        map_texts(_compute_statistics, f"struct<{fields}>"),
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rules: QualityRules = QualityRules(),
) -> QualityModel:
    """Fit the forest on the output of :func:`add_rule_statistics` and calibrate it on all labelled rows.

    ``label_col`` is 1 for good and 0 for bad documents; null and conflicting labels are ignored. The
    threshold minimises the number of misclassified rows, with ties resolved to the middle candidate. It falls
    back to :data:`UNCALIBRATED_THRESHOLD` unless both classes occur among the rows that pass the base rules.
    """
    passed = doc_stats.filter(~rules.base_failed()).select("doc_id", *STATISTIC_COLUMNS)
    features = passed.select(
        F.xxhash64(F.lit(rules.seed), "*").alias("draw"),
        _ratio_features().alias("shares"),
    )
    sample = (
        features.orderBy("draw")
        .limit(rules.n_trees * rules.rows_per_tree)
        .toArrow()["shares"]
        .combine_chunks()
    )
    forest = IsolationForest.fit(
        _to_feature_matrix(sample), rules.n_trees, rules.rows_per_tree, rules.seed
    )

    binned_scores = passed.groupBy(
        "doc_id", F.ceil(_anomaly_score(forest) * SCORE_STEPS).alias("step")
    ).count()
    histogram = (
        binned_scores.join(clean_binary_labels(labels, label_col), "doc_id")
        .groupBy("label", "step")
        .sum("count")
    )
    counts = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for label, step, count in histogram.collect():
        counts[label, step] = count
    if not counts.any(axis=1).all():
        return QualityModel(rules, forest, UNCALIBRATED_THRESHOLD)
    false_positives, true_positives = counts.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_steps = np.flatnonzero(errors == errors.min())
    return QualityModel(
        rules, forest, int(best_steps[len(best_steps) // 2]) / SCORE_STEPS
    )


def classify_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` (0 to 1) and ``kept``. A row exactly at the threshold is kept."""
    scored = doc_stats.withColumns(
        {
            "base_failed": model.rules.base_failed(),
            "anomaly": _anomaly_score(model.forest),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= model.threshold)
    )


def _ratio_features() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RATIO_FEATURES
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES))


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score_anomalies(features: pa.Array) -> pa.Array:
        return pa.array(forest.score(_to_feature_matrix(features)))

    return score_anomalies(_ratio_features())


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    data, offsets = flatten_binary_array(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return count_per_segment(byte_membership_mask(data, byte_values), offsets)

    line_data, line_offsets = flatten_binary_array(lines.vocabulary)
    has_word = (
        count_per_segment(
            ~byte_membership_mask(line_data, ASCII_WHITESPACE), line_offsets
        )
        > 0
    )[lines.codes]
    is_duplicate = np.ones(len(lines.codes), bool)
    is_duplicate[
        np.unique(
            _factorize_pairs(_word_text_indices(lines), lines.codes), return_index=True
        )[1]
    ] = False
    columns = [
        np.diff(words.bounds),
        np.diff(offsets) - count_bytes(ASCII_WHITESPACE + UTF8_CONTINUATIONS),
        count_bytes(SYMBOLS),
        count_per_segment(has_word & is_duplicate, lines.bounds),
        count_per_segment(_repeated_trigram_mask(words), words.bounds),
        count_bytes(ascii_uppercase.encode()),
        count_bytes(punctuation.encode()),
    ]
    return pa.StructArray.from_arrays(columns, STATISTIC_COLUMNS)


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    text_indices = _word_text_indices(words)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_codes = text_indices[starts]
    for offset in range(3):
        trigram_codes = _factorize_pairs(trigram_codes, words.codes[starts + offset])
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[np.bincount(trigram_codes)[trigram_codes] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _word_text_indices(words: TokenizedTexts) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense integer code."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
