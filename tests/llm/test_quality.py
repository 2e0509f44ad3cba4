"""Test rule statistics against brute-force counts, and isolation forest predictions on unlabelled rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from holdover.frames import create_local_df
from holdover.llm import quality, queries
from holdover.llm.forest import IsolationForest
from holdover.llm.quality import fit_quality, classify_quality, add_rule_statistics
from tests.llm.support import documents, make_edge_case_rows, prose, sample_documents
from tests.support.frames import assert_rows_equal, collect_tuples

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(
    st.lists(
        st.text("ab é😀#\n\n  \r\x0b\x1c\xa0", max_size=60), min_size=1, max_size=5
    )
)
def test_statistics_match_brute_force(texts):
    stats = quality._compute_statistics(pa.array(texts, pa.binary())).to_pylist()
    assert [tuple(row[name] for name in BASE_METRICS) for row in stats] == list(
        map(brute_force, texts)
    )


def test_forest_detects_outlier_and_is_neutral_when_fit_on_identical_rows():
    rows = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[0, 9, 0]]])
    assert IsolationForest.fit(rows, 100, 256, 0).score(rows).argmax() == 255
    assert set(IsolationForest.fit(np.ones((50, 3)), 10, 256, 0).score(rows)) == {0.5}


def test_rejects_unlabelled_low_quality_rows_and_handles_edge_cases(spark):
    rng = random.Random(15)
    # Synthetic texts, deliberately corrupted for this test.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "!! "),
    ]
    rows = [
        (n, (str if n % 10 else corruptions[n % 3])(prose(rng, rng.randint(60, 400))))
        for n in range(600)
    ]
    labels = [
        *((n, int(n % 10 > 0)) for n in range(300)),
        (1, 1),
        (2, 0),
        (None, 0),
        (301, None),
    ]
    stats_df = add_rule_statistics(
        documents(spark, rows := rows + make_edge_case_rows(rng, 5_000))
    )

    classified_df = classify_quality(
        stats_df, fit_quality(stats_df, create_local_df(spark, labels, LABELS_SCHEMA))
    )

    assert_rows_equal(
        classified_df.select("doc_id", *BASE_METRICS),
        [(doc_id, *brute_force(text)) for doc_id, text in rows],
    )
    kept_by_id = dict(collect_tuples(classified_df.select("doc_id", "kept")))
    assert sum(kept_by_id[n] != (n % 10 > 0) for n in range(300, 600)) <= 6
    assert [kept_by_id[doc_id] for doc_id in (9001, 9002, 9003, 9004, 9006)] == [
        False
    ] * 4 + [True]


def test_empty_tables(spark):
    for rows in [], [(1, prose(random.Random(16), 80))]:
        stats_df = add_rule_statistics(documents(spark, rows))
        classified_df = classify_quality(
            stats_df, fit_quality(stats_df, create_local_df(spark, [], LABELS_SCHEMA))
        )
        assert_rows_equal(classified_df.select("kept"), [(True,)] * len(rows))


def test_report_on_sample_data(spark, sample_dir):
    report = queries.quality_verdicts(spark, sample_dir)
    counts = [
        (doc_id, *brute_force(text))
        for doc_id, text, _ in sample_documents(spark, sample_dir)
    ]
    assert_rows_equal(
        report.drop("kept", "anomaly"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts],
    )
    labelled_df = report.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.95
