"""Toxicity scoring using a bidirectional GRU with attention over sliding windows of words.

Each word is represented by the sum of its word and stem embeddings, concatenated with the mean embedding of
its character trigrams, so out-of-vocabulary and misspelt words still carry a signal. A document's score is
the maximum over its windows. Labels are per document, so training backpropagates through the top window.

The network is trained on a bounded sample. Scoring is a single pass over the corpus, with no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.llm import gru
from holdover.llm.batches import (
    TokenizedTexts,
    flatten_binary_array,
    map_texts,
    positions_within_groups,
    split_words,
    text_bytes,
)
from holdover.llm.corpus import (
    clean_binary_labels,
    broadcast_model,
    stored,
    repartition_small_input,
)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
TRIGRAM_BITS = 14
STEM_LENGTH = 5
WINDOWS_PER_BATCH = 512
DOCUMENTS_PER_CLASS_AND_STEP = 16
WORD_DROPOUT = 0.15
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.1

# Term weight initialization: the pseudocount per label, the log-likelihood ratio reachable by chance,
# and the fraction of a text's highest ratio that a term must reach to be selected.
ODDS_SMOOTHING = 4
CHANCE_LEVEL = 6
NEAR_BEST = 0.4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training sample limits and network hyperparameters.

    For each label, up to ``max_rows_per_label`` whole documents are sampled by id hash, totalling at most
    ``max_bytes_per_label`` of text. The vocabulary holds words that occur in at least ``min_documents``
    sampled documents and is capped at ``max_words``, which also bounds the model size.
    """

    max_rows_per_label: int = 2_500
    max_bytes_per_label: int = 12 << 20
    max_words: int = 50_000
    min_documents: int = 2
    window_words: int = 32
    stride_words: int = 24
    embedding_size: int = 8
    n_units: int = 12
    n_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, so that no word is skipped"
            )


class _Windows(NamedTuple):
    """``codes[:, bounds[i]:bounds[i + 1]]`` are the windows of text ``i``. Padding has the code -1."""

    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Row ``i + 1`` of ``word_table`` embeds the word or stem ``known_words[i]``; row 0 is for unknown terms."""

    settings: ToxicityTrainingConfig
    known_words: pa.Array
    word_table: np.ndarray
    trigram_table: np.ndarray
    weights: gru.Weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a score from 0 to 1 for each text. A text without words scores 0."""
        words = _read(texts)
        windows = _windows(words, self.settings)
        logits = self._logits(
            self._embed(words.vocabulary, self._word_rows(words.vocabulary)),
            windows.codes,
        )
        scores = gru.sigmoid(
            np.maximum.reduceat(logits, windows.bounds[:-1]).astype(np.float64)
        )
        return pa.array(scores * (np.diff(words.bounds) > 0))

    def _word_rows(self, words: pa.Array) -> np.ndarray:
        """Return the ``word_table`` row indices of each word and its stem."""
        return (
            pc.index_in(_with_stems(words), self.known_words)
            .fill_null(-1)
            .to_numpy()
            .reshape(2, -1)
            .T
            + 1
        )

    def _embed(self, words: pa.Array, word_rows: np.ndarray) -> np.ndarray:
        """Return the input embedding of each word, followed by a row of zeros for padding."""
        trigrams, offsets = _hash_trigrams(words)
        trigram_embeddings = (
            np.add.reduceat(self.trigram_table.take(trigrams, axis=0), offsets[:-1])
            / np.diff(offsets)[:, None]
        )
        word_embeddings = self.word_table.take(word_rows.T, axis=0).sum(axis=0)
        return np.pad(
            np.hstack([word_embeddings, trigram_embeddings], dtype=np.float32),
            [(0, 1), (0, 0)],
        )

    def _logits(self, embeddings: np.ndarray, codes: np.ndarray) -> np.ndarray:
        batches = np.split(
            codes, range(WINDOWS_PER_BATCH, codes.shape[1], WINDOWS_PER_BATCH), axis=1
        )
        return np.concatenate(
            [
                gru.forward(self.weights, embeddings.take(batch, axis=0), batch >= 0)[0]
                for batch in batches
            ]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``column`` of ``labels``. Text is the only feature.

    Null and conflicting labels are ignored, and duplicate ids count once. Without a toxic example,
    the model rejects nothing.
    """
    valid_labels = stored(
        clean_binary_labels(labels, column).join(
            docs.select("doc_id").distinct(), "doc_id"
        ),
        "labels",
    )
    toxic_prior = valid_labels.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    hashed_labels = valid_labels.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "doc_id")
    )
    clean_df, toxic_df = (
        hashed_labels.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(settings.max_rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    running_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw", "doc_id")
    )
    sample = (
        texts.groupBy("label", "draw", "doc_id")
        .agg(F.max("text").alias("text"))
        .filter(F.length("text") <= settings.max_bytes_per_label)
        .withColumn("running_bytes", running_bytes)
        .filter(F.col("running_bytes") <= settings.max_bytes_per_label)
    )
    model = _train_on_sample(sample.toArrow().sort_by("draw"), toxic_prior, settings)
    # Arrow would otherwise retain the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the maximum over all windows of the text.

    Null, empty and wordless texts score 0. The score depends only on the text, so null ids and duplicate
    rows need no special handling. Other columns are preserved, and empty input produces empty output.
    """
    return repartition_small_input(docs).withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    toxic_prior: float,
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the network to texts labelled 0 or 1. ``toxic_prior`` is the fraction of toxic texts in the corpus."""
    rng = np.random.default_rng(settings.seed)
    words = _read(texts)
    indices_by_label = [
        _deduplicate_by_minhash(words, np.flatnonzero(labels == label))
        for label in (0, 1)
    ]
    model = _init_model(words, indices_by_label, settings, rng)
    if not len(indices_by_label[1]):
        model.weights["output_bias"][:] = -np.inf
        return model

    windows = _windows(words, settings)
    word_rows = model._word_rows(words.vocabulary)
    word_log_odds = np.append(model.word_table[word_rows, 0].sum(axis=1), -np.inf)
    optimizer = gru.Adam(model.weights)
    for step in range(settings.n_steps):
        batch = np.concatenate(
            [
                rng.choice(indices, DOCUMENTS_PER_CLASS_AND_STEP)
                for indices in indices_by_label
                if len(indices)
            ]
        )
        window_counts = np.diff(windows.bounds)[batch]
        codes = windows.codes[
            :,
            np.repeat(windows.bounds[batch], window_counts)
            + positions_within_groups(window_counts),
        ]
        # Warm-up: rank windows by the count-based log odds until the network can tell them apart.
        if step < settings.n_steps // 4:
            logits = word_log_odds[codes].max(axis=0)
        else:
            unique_codes, local_codes = _reindex_codes(codes)
            logits = model._logits(
                model._embed(
                    words.vocabulary.take(unique_codes), word_rows[unique_codes]
                ),
                local_codes,
            )
        top_windows = np.lexsort(
            [logits, np.repeat(np.arange(len(batch)), window_counts)]
        )[np.cumsum(window_counts) - 1]
        unique_codes, local_codes = _reindex_codes(codes[:, top_windows])
        rows = word_rows[unique_codes] * (
            rng.random((len(unique_codes), 2)) >= [WORD_DROPOUT, 0]
        )
        _train_step(
            model,
            optimizer,
            words.vocabulary.take(unique_codes),
            rows,
            local_codes,
            labels[batch],
            1 - step / settings.n_steps,
        )
    # Training batches were class-balanced, so correct the bias for the true class prior.
    model.weights["output_bias"] += np.log(toxic_prior / (1 - toxic_prior))
    return model


def _train_on_sample(
    sample: pa.Table, toxic_prior: float, settings: ToxicityTrainingConfig
) -> ToxicityModel:
    return train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        toxic_prior,
        settings,
    )


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(lambda texts: model_broadcast.value.score(texts), "double")


def _read(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, SEPARATORS)
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary.cast(pa.string())))


def _with_stems(words: pa.Array) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "", "-"
    )
    return pa.concat_arrays([words, stems])


def _windows(words: TokenizedTexts, settings: ToxicityTrainingConfig) -> _Windows:
    max_starts = np.maximum(np.diff(words.bounds) - settings.window_words, 0)
    window_counts = 1 - (-max_starts // settings.stride_words)
    # Shift the last window back to align it with the end of the text.
    starts = np.minimum(
        positions_within_groups(window_counts) * settings.stride_words,
        np.repeat(max_starts, window_counts),
    )
    positions = (
        np.repeat(words.bounds[:-1], window_counts)
        + starts
        + np.arange(settings.window_words)[:, None]
    )
    positions[positions >= np.repeat(words.bounds[1:], window_counts)] = -1
    return _Windows(
        np.append(words.codes, np.int32(-1))[positions],
        np.append(0, np.cumsum(window_counts)),
    )


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each byte of each word, and the word offsets."""
    data, offsets = flatten_binary_array(words)
    middle = data.astype(np.uint32)
    prev_bytes = np.roll(middle, 1)
    next_bytes = np.roll(middle, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
    return (prev_bytes << 16 | middle << 8 | next_bytes) * np.uint32(0x9E3779B1) >> (
        32 - TRIGRAM_BITS
    ), offsets


def _reindex_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_codes, local_codes = np.unique(np.append(codes, -1), return_inverse=True)
    return unique_codes[1:], local_codes[:-1].reshape(codes.shape) - 1


def _deduplicate_by_minhash(
    words: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    """Keep one text per MinHash, since near-duplicates would make their rare words look predictive of the label."""
    first_by_signature = {}
    for text_index in text_indices:
        if len(
            codes := words.codes[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
        ):
            shingles = np.zeros(len(codes), np.uint64)
            for offset in range(4):
                shingles = (
                    shingles + np.roll(codes, offset).astype(np.uint64) + 1
                ) * 0x9E3779B97F4A7C15
            # A single word can change the label of a short text, so short texts must match exactly.
            signature = shingles.min() if len(codes) >= 64 else codes
            first_by_signature.setdefault(signature.tobytes(), text_index)
    return np.array(list(first_by_signature.values()), np.int64)


def _init_model(
    words: TokenizedTexts,
    indices_by_label: list[np.ndarray],
    settings: ToxicityTrainingConfig,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialize small random weights, setting each word's first dimension from :func:`_selected_term_log_odds`."""
    terms = _with_stems(words.vocabulary).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(2, -1)
    doc_freqs = np.zeros((2, len(terms.dictionary)))

    def get_term_ids(text_index: int) -> np.ndarray:
        return term_ids[
            :, words.codes[words.bounds[text_index] : words.bounds[text_index + 1]]
        ].ravel()

    for label, text_indices in enumerate(indices_by_label):
        for text_index in text_indices:
            doc_freqs[label, get_term_ids(text_index)] += 1
    top_terms = np.argsort(-doc_freqs.sum(axis=0), kind="stable")[: settings.max_words]
    top_terms = top_terms[doc_freqs.sum(axis=0)[top_terms] >= settings.min_documents]

    word_table = rng.normal(
        0, 0.01, (len(top_terms) + 1, settings.embedding_size)
    ).astype(np.float32)
    word_table[1:, 0] = _selected_term_log_odds(
        doc_freqs, map(get_term_ids, indices_by_label[1])
    )[top_terms]
    trigram_table = rng.normal(
        0, 0.01, (1 << TRIGRAM_BITS, settings.embedding_size)
    ).astype(np.float32)
    weights = gru.init_weights(2 * settings.embedding_size, settings.n_units, rng)
    return ToxicityModel(
        settings, terms.dictionary.take(top_terms), word_table, trigram_table, weights
    )


def _selected_term_log_odds(
    doc_freqs: np.ndarray, toxic_texts: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the log odds ratio for terms among the most predictive in some toxic text, and 0 for all others.

    Among thousands of terms, many correlate with the toxic label by chance. They rarely rank highest in
    any one toxic text, because that text also contains a truly toxic term.
    """
    class_fractions = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    log_clean, log_toxic = np.log(doc_freqs / class_fractions + ODDS_SMOOTHING)
    expected = np.maximum(doc_freqs.sum(axis=0), 1) * class_fractions
    significance = (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
        axis=0
    ) * (log_toxic > log_clean)
    is_selected = np.zeros(len(significance), bool)
    for terms in toxic_texts:
        is_selected[
            terms[significance[terms] >= NEAR_BEST * significance[terms].max()]
        ] = True
    return (
        np.maximum(log_toxic - log_clean, 0)
        * is_selected
        * gru.sigmoid(significance - CHANCE_LEVEL)
    )


def _train_step(
    model: ToxicityModel,
    optimizer: gru.Adam,
    words: pa.Array,
    word_rows: np.ndarray,
    codes: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on a batch's log loss. Embeddings use plain SGD, so rare words change little."""
    logits, backward = gru.forward(
        model.weights, model._embed(words, word_rows)[codes], codes >= 0, train=True
    )
    gradients, d_inputs = backward(
        (gru.sigmoid(logits) - labels).astype(np.float32) / len(labels)
    )
    optimizer.step(gradients, LEARNING_RATE * lr_scale)

    d_embeddings = np.zeros((len(words) + 1, d_inputs.shape[-1]), np.float32)
    np.add.at(d_embeddings, codes, d_inputs)
    d_words, d_trigrams = np.hsplit(
        EMBEDDING_LEARNING_RATE * lr_scale * d_embeddings[:-1], 2
    )
    trigrams, offsets = _hash_trigrams(words)
    np.subtract.at(model.word_table, word_rows, d_words[:, None])
    np.subtract.at(
        model.trigram_table, trigrams, np.repeat(d_trigrams, np.diff(offsets), axis=0)
    )
