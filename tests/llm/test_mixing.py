"""Test source mixing against a reference that redistributes budgets iteratively and fully sorts each source."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdover.llm import mixing, queries
from holdover.llm.mixing import (
    MixBudget,
    mix_sources,
    plan_mix,
    weights_by_name,
    cyclic_weights,
)
from tests.llm.support import documents, make_edge_case_rows, prose, sample_documents
from tests.support.frames import assert_rows_equal, physical_plan, collect_tuples


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_source_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        share = (1.5 * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: capped.get(source, share * weights[source]) for source in sizes
        }
        if not (
            over_cap := {
                source: 2.0 * sizes[source]
                for source in sizes
                if targets[source] > 2 * sizes[source]
            }
        ):
            return sizes, targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = ["hot"] * 12 + ["a", "B", "é", "😀", "￮", "", None]
    regular_rows = [
        (n, prose(rng, rng.randint(5, 60)), rng.choice(sources)) for n in range(600)
    ]
    return [
        *regular_rows,
        *((*row, "odd") for row in make_edge_case_rows(rng, 20_000)),
        (700, None, "silent"),
    ]


def test_plan_matches_per_source_sort(spark, rows, no_broadcast):
    docs = documents(spark, rows)
    quality = F.expr("nullif(doc_id % 4, 3)")
    sizes, targets = compute_source_targets(rows)
    keyed_rows = collect_tuples(
        docs.select("doc_id", "text", "source", mixing._sampling_key(quality, 0))
    )
    keyed_sizes = [(source, key, size(text)) for _, text, source, key in keyed_rows]
    expected = []
    for doc_id, text, source, key in keyed_rows:
        epochs, remainder = (
            divmod(targets[source], sizes[source]) if sizes[source] else (0, 0)
        )
        midpoint = sum(
            n if k < key else n / 2
            for s, k, n in keyed_sizes
            if s == source and k <= key
        )
        sampled_size = size(text) * (int(epochs) + (midpoint <= remainder))
        expected.append(
            (doc_id, size(text), sizes[source], targets[source], sampled_size)
        )

    plan_df = plan_mix(docs, cyclic_weights([3, 1, 2]), MixBudget(1.5, 2), quality)

    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target", "taken"), expected
    )
    assert plan_df.columns == [
        *docs.columns,
        "source_size",
        "target",
        "copies",
        "taken",
    ]
    assert not re.search("Python|Arrow|Pandas", physical_plan(plan_df))


def test_takes_full_epochs_then_samples_remainder_by_quality(spark):
    docs = documents(
        spark,
        [(n, f"word {n}", "ab"[n % 2]) for n in range(2000)] + [(-1, "left out", "c")],
    )
    quality = F.when(F.col("doc_id") < 1000, 9).otherwise(1)

    mixed_df = mix_sources(
        docs, weights_by_name({"a": 11, "b": 1}), MixBudget(scale=4800 / 4002), quality
    )

    copies = Counter(row[0] for row in collect_tuples(mixed_df))
    assert mixed_df.columns == docs.columns
    assert Counter(copies[n] for n in range(0, 2000, 2)) == {2: 800, 3: 200}
    assert Counter(copies[n] for n in range(1, 2000, 2)) == {0: 800, 1: 200}
    assert 160 < sum(copies[n] for n in range(1, 1000, 2)) < 195
    assert -1 not in copies


def test_empty_input(spark):
    assert_rows_equal(plan_mix(documents(spark, []), cyclic_weights([1])), [])


def test_report_on_sample_data(spark, sample_dir):
    sizes, targets = compute_source_targets(sample_documents(spark, sample_dir))
    report = queries.source_mix(spark, sample_dir).toArrow().to_pandas()
    for source, group in report.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        assert group.target.to_numpy() == pytest.approx(targets[source])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
    assert (report.taken <= 2 * report["size"]).all()
