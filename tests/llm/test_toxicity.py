"""Test GRU gradients against finite differences, and classifier accuracy on held-out rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdover.frames import create_local_df
from holdover.llm import gru, queries
from holdover.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import documents, insulting, make_edge_case_rows, prose
from tests.support.frames import assert_rows_equal, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (n, (prose if n % 4 else insulting)(rng, rng.randint(1, 120)))
        for n in range(1200)
    ]
    edge_case_labels = [
        (9001, 0),
        (9002, 1),
        (9006, 0),
        (9006, 0),
        (9007, 0),
        (9007, 1),
        (9004, None),
        (None, 1),
        (-99, 1),
    ]
    labels_df = create_local_df(
        spark,
        [*((n, int(n % 4 == 0)) for n in range(1200)), *edge_case_labels],
        LABELS_SCHEMA,
    )
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows(rng, 50)),
        labels_df,
        settings=ToxicityTrainingConfig(max_rows_per_label=600),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs, mask, train=True)[1](d_outputs)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs, mask)[0] @ d_outputs
            values[index] += 1e-7
            perturbed = gru.forward(weights, inputs, mask)[0] @ d_outputs
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(
                (perturbed - baseline) / 1e-7, abs=1e-5
            )


def test_detects_single_toxic_word_at_every_position(model):
    words = prose(random.Random(11), 100).split()
    texts = [" ".join([*words[:i], "ZORKFACE!!", *words[i:]]) for i in range(101)]
    *toxic_scores, clean_score = model.score(
        pa.array([*texts, " ".join(words)], pa.binary())
    ).to_pylist()
    assert min(toxic_scores) > 0.5 > clean_score


def test_scores_and_filters_edge_cases(spark, model):
    rng = random.Random(12)
    clean_rows = make_edge_case_rows(rng, 200_000)
    docs = documents(
        spark, [*clean_rows, (1, prose(rng, 200_000) + " plonkwit"), (None, "grumblix")]
    )
    scores = collect_tuples(score_toxicity(docs, model).select("text", "score"))
    assert len(scores) == len(clean_rows) + 2
    assert all(
        0 <= score <= 1 if text and text.strip() else score == 0
        for text, score in scores
    )
    assert_rows_equal(
        drop_toxic(docs, model), collect_tuples(documents(spark, clean_rows))
    )


def test_empty_tables(spark, model):
    assert_rows_equal(score_toxicity(documents(spark, []), model), [])
    docs = documents(spark, [(1, "grumblix")])
    assert_rows_equal(
        score_toxicity(
            docs, fit_toxicity(docs, create_local_df(spark, [], LABELS_SCHEMA))
        ).select("score"),
        [(0.0,)],
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(
        collect_tuples(
            spark.read.parquet(f"{sample_dir}/labels.parquet").select("doc_id", "toxic")
        )
    )
    report = collect_tuples(queries.toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in report
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in report
        if held_out and doc_id in labels
    ]
    assert pairs.count((0, 1)) <= 0.03 * pairs.count((0, 0))
    assert pairs.count((1, 1)) >= pairs.count((1, 0))
