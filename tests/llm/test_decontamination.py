"""Test phrase and proximity search against a brute-force scan of every position."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from holdover.frames import create_local_df
from holdover.llm import postings, queries
from holdover.llm.decontamination import build_contamination_report, drop_contaminated
from holdover.llm.postings import PositionalIndex
from tests.llm.support import documents, make_edge_case_rows, prose, sample_documents
from tests.support.frames import assert_rows_equal, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def find_match_end(words, start, phrase, slop):
    if words[start] != phrase[0]:
        return None
    remaining_terms = list(phrase)
    for position in range(start, min(start + len(phrase) + slop, len(words))):
        if words[position] == remaining_terms[0] and not (
            remaining_terms := remaining_terms[1:]
        ):
            return position + 1
    return None


def brute_force(rows, items, slop):
    ngrams_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = tokenize(text)
        for offset in range(max(len(words) - 9, 1) if words else 0):
            ngrams_by_first_word[words[offset]].append(
                (words[offset : offset + 10], item_id)
            )
    for doc_id, text, *_ in rows:
        words, matched_positions, exact_ids, near_ids = (
            tokenize(text),
            set(),
            set(),
            set(),
        )
        for start, word in enumerate(words):
            for ngram, item_id in ngrams_by_first_word.get(word, []):
                if (end := find_match_end(words, start, ngram, slop)) == start + len(
                    ngram
                ):
                    matched_positions.update(range(start, end))
                    exact_ids.add(item_id)
                elif end:
                    near_ids.add(item_id)
        exact_ids, near_ids = (
            sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
        )
        yield doc_id, len(words), len(matched_positions), exact_ids, near_ids, bool(
            matched_positions
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = prose(rng, 30).split()
    shared_text = prose(rng, 10)
    null_id_text = prose(rng, 11)
    items = [
        (2, " ".join(words)),
        (10, shared_text),
        (9, shared_text),
        (9, shared_text),
        (3, "Émile, ZOLA"),
        (None, null_id_text),
    ]
    rows = [
        *make_edge_case_rows(rng),
        (1, "x " + ", ".join(words[3:17]) + " y " + "_".join(words[:10])),
        (2, " ".join(words[:9])),
        (3, " ".join([*words[:5], "padding", *words[5:10]])),
        (4, f"{shared_text} {shared_text}"),
        (4, f"{shared_text} {shared_text}"),
        (4, "another text with that id"),
        (5, "par Émile zola!"),
        (6, "par émile zola!"),
        (None, null_id_text),
    ]
    return rows, [*items, (4, None), (5, "?!")]


def test_report_matches_brute_force_on_edge_cases(spark, corpus, tmp_path):
    rows, items = corpus
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    assert_rows_equal(
        build_contamination_report(
            index, create_local_df(spark, items, ITEMS_SCHEMA), slop=1
        ),
        brute_force(rows, items, 1),
    )


def test_drops_only_contaminated_rows(spark, corpus):
    rows, items = corpus
    clean_rows = [
        row
        for row, report in zip(rows, brute_force(rows, items, 0), strict=True)
        if not report[-1]
    ]
    decontaminated_df = drop_contaminated(
        documents(spark, rows), create_local_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(decontaminated_df, collect_tuples(documents(spark, clean_rows)))


def test_proximity_search_with_repeated_terms_and_shuffle_joins(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(postings, "SIEVE_SLOTS", 2)
    rng = random.Random(9)
    texts = [rng.choices("aaabbc", k=40) for _ in range(20)]
    phrases = [rng.choices("abc", k=length) for length in (1, 2, 3, 4, 4, 5, 6)] + [
        ["a", "absent"]
    ]
    index = PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )

    matches_df = index.search(
        create_local_df(spark, enumerate(phrases), "phrase long, terms array<string>"),
        slop=2,
    )

    expected = [
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := find_match_end(words, start, phrase, 2))
    ]
    assert_rows_equal(
        matches_df.select("phrase", "doc", "start", "end", "gaps"), expected
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_report_handles_empty_tables(spark, tmp_path, rows, items):
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    assert_rows_equal(
        build_contamination_report(index, create_local_df(spark, items, ITEMS_SCHEMA)),
        brute_force(rows, items, 0),
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    items = collect_tuples(spark.read.parquet(f"{sample_dir}/benchmark.parquet"))
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(exact_ids),
            hashlib.sha256(",".join(exact_ids).encode()).hexdigest(),
            is_contaminated,
            len(near_ids),
        )
        for doc_id, n_words, n_matched, exact_ids, near_ids, is_contaminated in brute_force(
            sample_documents(spark, sample_dir), items, 2
        )
    ]
    assert any(row[5] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)
