"""Test URL rules on hand-written examples, and model accuracy on held-out URLs."""

import random
import re

import pytest

from holdover.frames import create_local_df
from holdover.llm import queries
from holdover.llm.urls import Rule, UrlTrainingConfig, fit_url_model, classify_urls
from tests.llm.support import prose
from tests.support.frames import assert_rows_equal, physical_plan, collect_tuples

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "verdict string, host string, path string"


def generate_urls(seed, n_urls):
    # All sites are synthetic test data.
    rng = random.Random(seed)
    for i in range(n_urls):
        site, page = prose(rng, 2).split()
        site, page = [
            (f"{site}-casino", page),
            (site, f"cheap-pills/{page}"),
            *[(site, page)] * 3,
        ][i % 5]
        yield f"https://{site}.example.org/{page}/{rng.randrange(999)}", i % 5 < 2


def test_model_learns_from_host_and_path(spark):
    train_df = create_local_df(
        spark,
        [*generate_urls(1, 300), (None, True), ("http://a.example", None)],
        LABELLED_URLS_SCHEMA,
    )
    classified_df = classify_urls(
        create_local_df(spark, generate_urls(2, 200), LABELLED_URLS_SCHEMA),
        fit_url_model(train_df, UrlTrainingConfig(250)),
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 196


@pytest.mark.parametrize("as_table", [False, True])
def test_rule_matching_on_edge_case_urls(spark, as_table):
    long_path = "/" + "é1" * 200_000
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É.org/fr/\n/y://net/", "É.org", "/fr/\n/y://net/", "org/fr/", "allow"),
        ("http://tie.example/a", "tie.example", "/a", "tie.example/", "block"),
        ("http://example.com" + long_path, "example.com", long_path, None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    schema = (
        "url string, host int, path int, rule int, score int, verdict int, grams int"
    )
    pages_df = create_local_df(
        spark, [(row[0], *range(6)) for row in expected], schema
    ).repartition(2)
    rules = [
        *queries.URL_RULES,
        Rule("allow", "tie.example", "/"),
        Rule("block", "tie.example", "/"),
    ]
    if as_table:
        rules = create_local_df(
            spark,
            [*rules, *rules, ("block", None, ""), (None, "magnet", None)],
            RULES_SCHEMA,
        )

    classified_df = classify_urls(
        pages_df, fit_url_model(create_local_df(spark, [], LABELLED_URLS_SCHEMA)), rules
    )

    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classified_df.columns == pages_df.columns
    assert not re.search("Python|Arrow|Pandas", physical_plan(classified_df))


def test_rule_table_matches_rule_list_on_skewed_urls(spark, no_broadcast):
    rng = random.Random(3)

    def generate_host_and_path():
        return (
            ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4))),
            "/" + prose(rng, 1)[: rng.randrange(4)],
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(300)
    ]
    urls = [("http://" + "".join(generate_host_and_path()),) for _ in range(600)]
    pages_df = create_local_df(spark, urls + urls[:1] * 300, "url string")
    expected = collect_tuples(classify_urls(pages_df, [0.0, 0.0], rules))
    assert len({rule for _, _, _, rule, _, _ in expected}) > 30
    assert_rows_equal(
        classify_urls(
            pages_df, [0.0, 0.0], create_local_df(spark, rules, RULES_SCHEMA)
        ),
        expected,
    )


def test_rules_override_model(spark):
    pages_df = create_local_df(
        spark, [("http://a.org/fr/",), ("http://a.org/es/",)], "url string"
    )
    classified_df = classify_urls(pages_df, [9.0, 0.0], queries.URL_RULES)
    assert_rows_equal(
        classified_df.select("path", "verdict"), [("/fr/", "allow"), ("/es/", "block")]
    )


def test_empty_input(spark):
    for empty_rules in ([], create_local_df(spark, [], RULES_SCHEMA)):
        assert_rows_equal(
            classify_urls(
                create_local_df(spark, [], "url string"), [0.0, 0.0], empty_rules
            ),
            [],
        )
