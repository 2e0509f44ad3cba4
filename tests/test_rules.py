"""Test prefix rule matching against its reference SQL. All routes and rules are synthetic."""

import re

import pytest

from holdover.operators import rules
from holdover.plans.lookups import prefix_rule_match
from holdover.storage.workspace import materialize
from tests.support.expected import assert_expected_result
from tests.support.frames import add_rows, assert_rows_equal, physical_plan
from tests.support.shop import MINUTE_MS, ShopFixture


def rule(prefix, decision="allow", min_qty=None):
    return {"prefix": prefix, "decision": decision, "min_qty": min_qty}


def make_shop_with_rules(spark, data_dir, rule_set, requests):
    """Create a shop serving no rules at tick 1 and `rule_set` at tick 2. Requests are (request_id, tick, route, qty)."""
    shop = ShopFixture(spark, data_dir, ("rules",))
    shop.publish(1, 2, "rule_rows", rule_set)
    shop.tick_to(2)
    rows = [
        {"request_id": n, "arrived_ms": tick * MINUTE_MS, "route": route, "qty": qty}
        for n, tick, route, qty in requests
    ]
    add_rows(data_dir, "requests", rows)
    return shop


NESTED_RULES = [
    rule("/a"),
    rule("/a", "deny", 5),
    rule("/a/", "review"),
    rule("/a/b", "review", 2),
    rule("/a/b/c", "deny"),
    rule("/a/b/c", "allow"),
    rule("/a/b/c/d", "deny", 100),
    rule("/é/%"),
    rule("/x", None),
    rule(None),
]
RULE_SETS = {
    "none": [],
    "nested": NESTED_RULES,
    "with a root": [*NESTED_RULES, rule("", "review", 1)],
    "crowded branch": [*NESTED_RULES, *(rule(f"/a/{n}", "deny") for n in range(200))],
    "crowded leaves": [
        *NESTED_RULES,
        rule(""),
        *(rule(f"/a/b/c/{n}", "deny") for n in range(200)),
    ],
    "many bands": [
        *NESTED_RULES,
        *(rule("/a", ("allow", "deny")[n % 2], n) for n in range(200)),
    ],
}
ROUTES = [
    None,
    "",
    "/",
    "a",
    "/a",
    "/ab",
    "/a/",
    "/a//b",
    "/a/7",
    "/a/b",
    "/a/bc",
    "/a/b/c",
    "/a/b/c/7/e",
    "/x",
]
ROUTES += ["/é/%", "/é/z", "/a/b/c/d" + "/e" * 300]


@pytest.mark.parametrize("name", RULE_SETS)
def test_matches_longest_prefix_with_bounded_candidate_count(
    spark, tmp_path, no_broadcast, monkeypatch, name
):
    cases = [
        (tick, route, qty)
        for tick in (1, 2)
        for route in ROUTES
        for qty in (None, -1, 2, 5, 100)
    ]
    shop = make_shop_with_rules(
        spark,
        tmp_path,
        RULE_SETS[name],
        [(n, *case) for n, case in enumerate(cases)] * 2,
    )
    original_func = rules.answer_each_once
    candidate_dfs = []

    def capture_candidates(*args, **kwargs):
        candidate_dfs.append(original_func(*args, **kwargs))
        return candidate_dfs[-1]

    monkeypatch.setattr(rules, "answer_each_once", capture_candidates)
    assert_expected_result(
        "prefix_rule_match", prefix_rule_match(spark, shop.folder), shop.folder
    )
    assert (
        candidate_dfs[0]
        .filter(f"size(candidates) > {rules.MAX_BANDS_PER_STEM}")
        .isEmpty()
    )


def test_requests_with_same_id_are_deduplicated_only_if_identical(
    spark, tmp_path, no_broadcast
):
    requests = [
        (1, 2, "/a/x", 1),
        (1, 2, "/a/y", 1),
        (1, 2, "/a/y", None),
        (1, 2, None, 1),
    ]
    shop = make_shop_with_rules(
        spark, tmp_path, [rule("/a")], [*requests, requests[0], requests[-1]]
    )
    assert_rows_equal(
        prefix_rule_match(spark, shop.folder),
        [(1, 1, 2, "/a", "allow")] * 3 + [(1, 1, 2, None, None)],
    )


def test_matches_routes_with_invalid_utf8(spark, tmp_path):
    # Deliberately malformed: the first path segment ends with only the first byte of a three-byte UTF-8 character.
    segment_expr = "'/' || string(X'E4')"
    version_df = spark.range(1).selectExpr("1L AS feed_id", "1L AS version")
    facts_df = materialize(
        version_df.selectExpr(
            "*", "1 AS request_id", f"{segment_expr} || '/b/c' AS route", "1 AS qty"
        ),
        "facts",
    )
    rules_df = version_df.selectExpr(
        "*",
        "1 AS entry_id",
        "0 AS min_qty",
        f"stack(2, 1, {segment_expr}, 'allow', 2, {segment_expr} || '/b', 'deny') AS (line_no, prefix, decision)",
    )
    matched_df = rules.match_most_specific_rule(
        ShopFixture(spark, tmp_path, ("rules",)).history,
        facts_df,
        rules_df,
        fact_id="request_id",
    )
    assert_rows_equal(matched_df.select("decision"), [("deny",)])


def test_requests_are_shuffled_and_sorted_once_and_never_by_route(
    spark, sample_dir, no_broadcast
):
    plan = physical_plan(prefix_rule_match(spark, sample_dir))
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*(request_id|route|quantity)#", plan
    )
    assert re.search(
        r"SortMergeJoin .* LeftOuter\n.*Project .*\n.*Filter .*\n.*Window ", plan
    )
