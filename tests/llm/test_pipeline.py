"""Test the pipeline end to end on a corpus designed to exercise every stage."""

import itertools
import json
import random
from collections import Counter

import pytest

import corpus_pipeline
from holdover.frames import create_local_df
from holdover.llm.corpus import stored
from tests.llm.support import documents, insulting, make_edge_case_rows, prose
from tests.support.frames import assert_rows_equal, collect_tuples


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(19)
    item, long_text = prose(rng, 25), prose(rng, 3000)
    rows = [
        (n, (prose if n % 4 else insulting)(rng, 60), rng.choice(["a", "b", None]))
        for n in range(400)
    ]
    rows += [
        (500, long_text),
        (501, long_text + " er"),
        (502, rows[1][1]),
        (503, f"{prose(rng, 50)} {item}"),
    ]
    rows += make_edge_case_rows(rng)
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 4 == 0)) for n in range(400)],
        [(1, item), (2, None)],
    )

    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir), name))

    raw, non_toxic, deduped, decontaminated, mixed, written = (
        Counter(collect_tuples(df.select("doc_id"))) for df in stage_dfs
    )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    assert raw - non_toxic == {(n,): 1 for n in range(0, 400, 4)}
    assert non_toxic - deduped == {(n,): 1 for n in (501, 502, 9002, 9003, 9006, None)}
    assert deduped - decontaminated == {(503,): 1}
    assert (
        set(mixed) <= set(decontaminated)
        and mixed.total() > decontaminated.total()
        and mixed <= decontaminated + decontaminated
    )
    assert written == mixed
    starts, lengths = zip(
        *sorted(collect_tuples(stage_dfs[-1].select("start", "n_tokens"))), strict=True
    )
    assert list(starts) == [0, *itertools.accumulate(lengths)][:-1]


def test_failed_job_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark, tmp_path / "tables", [(n, f"text {n}") for n in range(6)], [], []
    )
    output_dir = tmp_path / "out [1]"
    calls = Counter()

    def stable_stage(spark, docs, sf_dir):
        calls["first"] += 1
        return docs.filter("doc_id > 0")

    def flaky_stage(spark, docs, sf_dir):
        calls["second"] += 1
        return docs.filter(
            "doc_id > 1"
            if calls["second"] > 1
            else "if(doc_id < 4, true, raise_error('power cut'))"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", stable_stage), ("second", flaky_stage), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.prepare(spark, corpus_dir, str(output_dir))
    token_files = corpus_pipeline.prepare(spark, corpus_dir, str(output_dir))

    assert (
        corpus_pipeline.prepare(spark, corpus_dir, str(output_dir)).folder
        == token_files.folder
    )
    assert calls == {"first": 1, "second": 2}
    assert_rows_equal(
        token_files.documents().select("doc_id"), [(n,) for n in range(2, 6)]
    )
    stages = json.loads((output_dir / "progress.json").read_text())["stages"]
    assert [stage["n_rows"] for stage in stages.values()] == [5, 4, 4]
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.prepare(spark, str(tmp_path / "others"), str(output_dir))


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])), []
    )
