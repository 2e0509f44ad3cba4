import itertools
import re

from holdover.frames import create_local_df
from holdover.operators import enrichment
from holdover.plans.lookups import last_known_price_enrich
from tests.support.frames import assert_rows_equal, physical_plan
from tests.support.shop import ShopFixture


def test_lookup_nearest_records_handles_repeats_changes_and_gaps(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(enrichment, "VERSIONS_PER_STRETCH", 2)
    shop = ShopFixture(spark, tmp_path, ("prices",))
    versions = [1, 2, 5, 6, 9]
    for version in versions:
        shop.announce(1, version)
    shop.tick_to(9)
    records, expected = [], [(1, 5, None, None, None)]
    for sku, prices in enumerate(
        itertools.product([10, 20, None, "unlisted"], repeat=len(versions))
    ):
        price_history = [
            record
            for record in zip(versions, prices, strict=True)
            if record[1] != "unlisted"
        ]
        records += [(1, version, sku, price) for version, price in price_history]
        for version in versions:
            last_record = max(
                (record for record in price_history if record[0] <= version),
                default=None,
            )
            next_record = min(
                (record for record in price_history if record[0] > version),
                default=None,
            )
            expected.append((1, version, sku, last_record, next_record))
    lookup_df = create_local_df(
        spark, records, "feed_id long, version long, sku long, price long"
    )
    facts_df = create_local_df(
        spark, [row[:3] for row in expected], "feed_id long, version long, sku long"
    )
    assert_rows_equal(
        enrichment.lookup_nearest_records(
            shop.history.pinned(), facts_df, lookup_df, "sku", fact_id="version"
        ),
        expected,
    )


def test_prices_are_shuffled_once_and_only_changes_are_joined(
    spark, tmp_path, no_broadcast, monkeypatch
):
    shop = ShopFixture(spark, tmp_path, ("prices",))
    unchanged_prices = {f"s{n}": n for n in range(100)}
    for tick, price in [(1, 10), (2, 10), (3, None), (4, 20)]:
        shop.publish_prices(1, tick, a=price, **unchanged_prices)
    shop.request(
        (1, 1, "a"), (2, 3, "a"), (2, 3, "a"), (3, 2, "s7"), (4, 4, None), (5, 4, "")
    )
    shop.tick_to(4)
    original_lookup = enrichment.lookup
    lookup_dfs = []

    def spy_lookup(facts_df, lookup_df, *args, **kwargs):
        lookup_dfs.append(lookup_df)
        return original_lookup(facts_df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(enrichment, "lookup", spy_lookup)
    enriched_df = last_known_price_enrich(spark, shop.folder).drop("feed_id", "version")
    unmatched_rows = [(4, None, None, False), (5, None, None, False)]
    assert_rows_equal(
        enriched_df,
        [(1, 1, 10, False), (2, 2, 10, True), (3, 2, 7, False), *unmatched_rows],
    )
    plan = physical_plan(lookup_dfs[0])
    assert (
        plan.count("Exchange hashpartitioning")
        == len(re.findall(r"- Sort \[", plan))
        == 1
    )
    assert lookup_dfs[0].count() == len(unchanged_prices) + 2
