"""Test every built-in report and job against an independently defined expected result."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from holdover import frames
from holdover.operators import history
from holdover.plans.catalog import plans
from tests.support.expected import assert_expected_result
from tests.support.frames import physical_plan, settings, write_tables
from tests.support.shop import ShopFixture


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Run all selected plans concurrently up front, since small Spark jobs leave most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = {
        "sample": (spark, sample_dir),
        "awkward and shuffled": (no_broadcast_session, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def check_plan(name, tables):
        session, input_dir = inputs[tables]
        assert_expected_result(name, plans()[name](session, input_dir), input_dir)

    with ThreadPoolExecutor(4) as pool:
        selected_tests = [
            item for item in request.session.items if "outcomes" in item.fixturenames
        ]
        return {
            item: pool.submit(check_plan, **item.callspec.params)
            for item in selected_tests
        }


@pytest.mark.parametrize(
    "name", ["carry_forward", "unmatched_requests", "cross_feed_comparison"]
)
def test_size_limits_change_physical_plans_but_not_results(
    spark, awkward_dir, no_broadcast, monkeypatch, name
):
    monkeypatch.setattr(history, "MAX_BROADCAST_TICKS", 0)
    monkeypatch.setattr(history, "MAX_BROADCAST_FILES", 0)
    monkeypatch.setattr(history, "MAX_BROADCAST_FOLDERS", 0)
    monkeypatch.setattr(history, "MAX_ID_RANGES", 1)
    monkeypatch.setattr(frames, "MAX_LOCAL_ROWS", 0)
    result_df = plans()[name](spark, awkward_dir)
    assert not re.search(
        r"Join \[feed_id#\w+, (version|tick)#\w+\]", physical_plan(result_df)
    )
    assert_expected_result(name, result_df, awkward_dir)


@pytest.mark.parametrize("max_local_rows", [100, 0])
def test_pinned_history_is_unaffected_by_later_ticks(
    spark, tmp_path, monkeypatch, max_local_rows
):
    monkeypatch.setattr(frames, "MAX_LOCAL_ROWS", max_local_rows)
    shop = ShopFixture(spark, tmp_path, ["prices"])
    pinned_history = shop.history.pinned()
    shop.tick_to(5)
    assert pinned_history.timeline.count() == 1


@pytest.mark.parametrize(
    ("name", "most_jobs"),
    [
        ("carry_forward", 14),
        ("snapshot_as_of", 18),
        ("snapshot_diff", 14),
        ("enrich_with_snapshot", 20),
        ("unmatched_requests", 20),
        ("range_lookup", 42),
        ("prefix_rule_match", 32),
    ],
)
def test_admission_is_evaluated_once_and_eager_job_count_is_bounded(
    spark, sample_dir, no_broadcast, name, most_jobs
):
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = physical_plan(plans()[name](spark, sample_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert "dir_entries" not in plan and plan.count("price_rows") <= 1
    assert len(sc.statusTracker().getJobIdsForGroup(name)) <= most_jobs


@pytest.mark.parametrize(
    "name",
    [name for name, plan in plans().items() if plan.__module__.endswith(".lookups")],
)
def test_lookups_use_only_equi_joins(spark, sample_dir, name):
    plan = physical_plan(plans()[name](spark, sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_admission_needs_no_shuffle(spark, sample_dir, no_broadcast):
    assert "Exchange hashpartitioning" not in physical_plan(
        plans()["admission_audit"](spark, sample_dir)
    )


def test_single_version_read_uses_predicate_pushdown_and_avoids_shuffle(
    spark, tmp_path, no_broadcast
):
    shop = ShopFixture(spark, tmp_path)
    for tick in (1, 2, 3):
        shop.publish_prices(1, tick, a=tick)
    shop.tick_to(3)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(shop.history.snapshots(shop.prices, only=[(1, 2)]))
    assert "GreaterThanOrEqual(entry_id,2), LessThanOrEqual(entry_id,2)" in plan
    assert "hashpartitioning(entry_id" not in plan


def test_scans_prune_unused_columns(spark, sample_dir, no_broadcast):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(plans()["enrich_with_snapshot"](spark, sample_dir))
    assert (
        "category:string" in plan
        and "title:string" not in plan
        and "route:string" not in plan
    )
