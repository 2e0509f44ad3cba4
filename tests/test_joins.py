import re

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdover.operators.joins import (
    MAX_GAPS,
    duplicate_row_salt_expr,
    fits_broadcast,
    find_hot_keys,
    join_all_matches,
    lookup,
    build_range_pruning_filter,
)
from holdover.storage.workspace import materialize
from tests.support.frames import (
    assert_rows_equal,
    physical_plan,
    settings,
    collect_tuples,
)

FIXED_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have join key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return materialize(
        spark.range(30_000).selectExpr("id AS fact_id", key_expr), "facts"
    )


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(900).selectExpr("id AS key", "id * 2 AS value"), "table"
    )


def max_partition_fraction(df) -> float:
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_only_small_inputs_are_broadcast(spark, table):
    assert fits_broadcast(table)
    assert not fits_broadcast(table, growth=1_000_000)
    assert not fits_broadcast(spark.range(10**9).filter("id < 5"))


@given(
    st.lists(
        st.lists(st.integers(-200, 200), min_size=1, max_size=2).map(
            lambda bounds: (min(bounds), max(bounds))
        )
    )
)
def test_range_filter_covers_all_ranges_and_is_exact_within_gap_limit(ranges):
    condition = re.sub(r"(\d)L", r"\1", build_range_pruning_filter("x", ranges))
    matched = {
        x
        for (x,) in duckdb.sql(
            f"SELECT x FROM range(-201, 202) AS t(x) WHERE {condition}"
        ).fetchall()
    }
    expected = {x for low, high in ranges for x in range(low, high + 1)}
    assert matched == expected if len(ranges) <= MAX_GAPS + 1 else matched >= expected


def test_hot_key_salt_count_is_proportional_to_frequency(facts):
    assert [n_salts for _, n_salts in find_hot_keys(facts.select("key"))] == [6, 6]
    assert find_hot_keys(facts.select("fact_id")) == find_hot_keys(facts.limit(0)) == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salting_does_not_change_the_result(facts, table, no_broadcast, how):
    unsalted_df = facts.join(table, "key", how).select("fact_id", "key", "value")
    assert_rows_equal(
        lookup(facts, table, ["key"], how, spread_by="fact_id"),
        collect_tuples(unsalted_df),
    )


def test_lookup_preserves_columns_that_collide_with_internal_names(
    facts, table, no_broadcast
):
    facts = facts.withColumns({name: F.lit("own") for name in ("_table_key", "_salt")})
    joined_df = lookup(facts, table, ["key"], spread_by="fact_id")
    assert_rows_equal(
        joined_df.select("_table_key", "_salt").distinct(), [("own", "own")]
    )


def test_hot_key_matches_when_join_key_types_differ(facts, table, no_broadcast):
    int_key_df = table.withColumn("key", F.expr("int(key)"))
    assert (
        lookup(facts, int_key_df, ["key"], "inner", spread_by="fact_id").count()
        == facts.join(int_key_df, "key").count()
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, facts, table, no_broadcast
):
    with settings(spark, FIXED_PARTITIONS):
        assert max_partition_fraction(facts.join(table, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(lookup(facts, table, ["key"], spread_by="fact_id"))
            < 0.16
        )


def test_duplicate_facts_are_distributed_across_partitions(spark, table, no_broadcast):
    duplicates_df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "0L AS fact_id", "id div 100000 AS key"
    )
    with settings(spark, FIXED_PARTITIONS):
        joined_df = lookup(
            duplicates_df,
            table,
            ["key"],
            "inner",
            spread_by=duplicate_row_salt_expr("fact_id"),
        )
        assert joined_df.count() == 32_000 and max_partition_fraction(joined_df) < 0.3


def test_deduplication_reuses_the_join_shuffle(spark, facts, table, no_broadcast):
    with settings(spark, FIXED_PARTITIONS):
        joined_df = lookup(
            facts.union(facts), table, ["key"], spread_by="fact_id", distinct=True
        )
        assert physical_plan(joined_df).count("Exchange hashpartitioning") == 2
        assert_rows_equal(
            joined_df,
            collect_tuples(facts.join(table, "key", "left").select(*joined_df.columns)),
        )
        assert max_partition_fraction(joined_df) < 0.16


def test_heavily_duplicated_rows_are_deduplicated_before_the_shuffle(
    spark, facts, table, no_broadcast
):
    duplicates_df = spark.range(10_000).selectExpr("0L AS fact_id", "7L AS key")
    with settings(spark, FIXED_PARTITIONS):
        joined_df = lookup(
            facts.union(duplicates_df),
            table,
            ["key"],
            spread_by="fact_id",
            distinct=True,
        )
        assert "REPARTITION" not in physical_plan(joined_df)
        assert joined_df.count() == facts.count()


def test_aqe_splits_skewed_partitions_missed_by_salting(spark, table, no_broadcast):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS fact_id", "fact_id % 900 AS key"
    )
    aggregated_df = table.groupBy("key").agg(F.max("value"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_thresholds):
        joined_df = lookup(
            skewed_df.withColumn("noise", F.rand(0)),
            aggregated_df,
            ["key"],
            spread_by="fact_id",
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_right_side_hot_key_is_salted_without_extra_rows(spark, facts, no_broadcast):
    records_df = facts.withColumnRenamed("fact_id", "record_id")
    requests_df = spark.range(1_200).selectExpr(
        "id AS ask_id", "nullif(id, 1100) AS key"
    )
    with settings(spark, FIXED_PARTITIONS):
        joined_df = join_all_matches(
            requests_df,
            records_df,
            ["key"],
            spread_by="ask_id",
            spread_table_by=["record_id"],
        )
        assert_rows_equal(
            joined_df,
            collect_tuples(
                requests_df.join(records_df, "key", "left").select(*joined_df.columns)
            ),
        )
        assert max_partition_fraction(joined_df) < 0.2
