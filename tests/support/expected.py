"""Brute-force references and error-bound checks for reports and jobs that have no SQL equivalent."""

import itertools
from collections import Counter, defaultdict

from holdover.plans import sql
from tests.support.frames import (
    query_with_ctes,
    assert_rows_equal,
    read_rows,
    run_sql,
    collect_tuples,
)
from tests.support.model import ReferenceModel, tick_of

RETRAINING_MS = [1_709_510_400_000 + hours * 3_600_000 for hours in (6, 10, 17)]


def assert_expected_result(name: str, result_df, folder: str) -> None:
    """Assert that ``result_df`` is the expected output of the named report or job for the tables in ``folder``."""
    if name in EXACT_REFERENCES:
        assert_rows_equal(result_df, EXACT_REFERENCES[name](ReferenceModel(folder)))
    elif name in TOLERANCE_CHECKS:
        TOLERANCE_CHECKS[name](collect_tuples(result_df), folder)
    else:
        columns, rows = run_sql(folder, sql.build_statement(name))
        assert result_df.columns == columns
        assert_rows_equal(result_df, rows)


def text_lines(model):
    for feed in model.feeds("text"):
        for version in model.versions(feed):
            for file in version.files:
                for offset, line in model.numbered_lines(file):
                    yield file.entry_id, offset, feed.feed_id, version.tick, line


def union_version_files(model):
    for feed in model.feeds("text", "blocklist"):
        for version in model.versions(feed):
            file_counts = Counter(
                line for file in version.files for line in set(model.lines([file]))
            )
            for line, occurrences in Counter(model.lines(version.files)).items():
                yield feed.feed_id, version.tick, line, occurrences, file_counts[line]


def line_diff(model):
    for feed in model.feeds("text", "blocklist", "pairs"):
        previous_counts = Counter()
        for version in model.versions(feed):
            current_counts = Counter(model.lines(version.files))
            for line in previous_counts | current_counts:
                if previous_counts[line] != current_counts[line]:
                    yield feed.feed_id, version.tick, line, previous_counts[
                        line
                    ], current_counts[line]
            previous_counts = current_counts


def skip_seen_files(model):
    admission_counts = Counter()
    for feed in model.feeds():
        for tick in model.ticks(feed, changes=["touch"]):
            for entry, mtime_ms in tick.admitted:
                admission_counts[entry.entry_id] += 1
                yield entry.entry_id, tick.tick, feed.feed_id, mtime_ms, admission_counts[
                    entry.entry_id
                ]


def replay_with_incidents(model):
    prices = model.records("price_rows")
    for feed in model.feeds():
        for planned, (tick, existing_files) in zip(
            model.ticks(feed), model.with_incidents(feed)
        ):
            amounts = [
                record.price or 0
                for file in existing_files
                for record in prices[file.entry_id]
            ]
            outcome = (
                tick.tick,
                tick.ran_ms,
                tick.listing_ok,
                tick.version,
                len(tick.admitted),
            )
            served_stats = (
                len(tick.files) - len(existing_files),
                len(existing_files),
                len(amounts),
                sum(amounts),
            )
            yield feed.feed_id, *outcome, *served_stats, planned.version


def incident_impact(model):
    records = model.records("price_rows")
    requests = {
        request.request_id: request for request in read_rows(model.folder, "requests")
    }.values()

    def build_price_lookup(files):
        rows = sorted(
            (r.entry_id, r.line_no, r.sku, r.price)
            for file in files
            for r in records[file.entry_id]
        )
        return {sku: price for _, _, sku, price in rows if sku is not None}

    for feed in model.feeds("prices"):
        planned_ticks, actual_ticks = model.ticks(feed), model.with_incidents(feed)
        planned_prices = {
            tick.tick: build_price_lookup(tick.files) for tick in model.versions(feed)
        }
        served_prices = {
            tick.tick: build_price_lookup(files)
            for tick, files in actual_ticks
            if tick.tick == tick.version
        }
        quotes_by_versions = defaultdict(list)
        for request in requests:
            tick = tick_of(feed, request.arrived_ms)
            if request.feed_id == feed.feed_id and tick <= len(actual_ticks):
                planned = planned_ticks[tick - 1].version
                served = actual_ticks[tick - 1][0].version
                price_pair = planned_prices[planned].get(request.sku), served_prices[
                    served
                ].get(request.sku)
                quotes_by_versions[planned, served].append((request.qty, *price_pair))
        for versions, quotes in quotes_by_versions.items():
            correction = sum(
                qty * (expected - actual)
                for qty, expected, actual in quotes
                if None not in (qty, expected, actual)
            )
            if n_mispriced := sum(expected != actual for _, expected, actual in quotes):
                yield feed.feed_id, *versions, len(quotes), n_mispriced, correction


def join_two_snapshots(model):
    prices = model.records("price_rows")
    for feed, blocklist_feed in itertools.product(
        model.feeds("prices"), model.feeds("blocklist")
    ):
        blocklists = {
            version.tick: model.blocked(version.files)
            for version in model.versions(blocklist_feed)
        }
        for tick in model.ticks(feed):
            now_ms = feed.zero_ms + tick.tick * feed.slide_ms
            blocklist_version = max(
                (
                    v
                    for v in blocklists
                    if blocklist_feed.zero_ms + v * blocklist_feed.slide_ms <= now_ms
                ),
                default=None,
            )
            skus = {
                record.sku for file in tick.files for record in prices[file.entry_id]
            } - {None}
            yield feed.feed_id, blocklist_feed.feed_id, tick.tick, tick.version, blocklist_version, len(
                skus
            ), len(
                skus & blocklists.get(blocklist_version, set())
            )


def blocklist_filter_stream(model):
    blocklists = [
        (feed, {v.tick: model.blocked(v.files) for v in model.versions(feed)})
        for feed in model.feeds("blocklist")
    ]
    for request in read_rows(model.folder, "requests"):
        if not any(
            request.sku in versions[_active_version(feed, versions, request.arrived_ms)]
            for feed, versions in blocklists
        ):
            yield request.request_id, request.arrived_ms, request.sku


def multi_feed_enrich_stream(model):
    feed = next(iter(model.feeds("pairs")), None)
    titles = {}
    for version in model.versions(feed) if feed else []:
        pairs = (
            line.split("\t", 1) for line in model.lines(version.files) if "\t" in line
        )
        titles[version.tick] = dict(sorted(pairs, key=lambda pair: pair[1].encode()))
    for *priced_fields, sku, arrived_ms in query_with_ctes(
        model.folder,
        "SELECT request_id, feed_id, version, price, sku, arrived_ms FROM priced_requests",
    ):
        title_version = _active_version(feed, titles, arrived_ms) if feed else None
        yield *priced_fields, title_version, titles.get(title_version, {}).get(sku)


def approx_visitors_per_version(rows, folder):
    visitors = _group_rows(
        query_with_ctes(
            folder, "SELECT feed_id, version, visitor_id FROM price_deliveries"
        )
    )
    assert sorted(row[:2] for row in rows) == sorted(visitors)
    for feed_id, version, n_deliveries, version_estimate, cumulative_estimate in rows:
        cumulative_ids = {
            id_
            for (feed, v), ids in visitors.items()
            if feed == feed_id and v <= version
            for id_ in ids
        }
        assert n_deliveries == len(visitors[feed_id, version])
        for estimate, exact in [
            (version_estimate, len(set(visitors[feed_id, version]) - {None})),
            (cumulative_estimate, len(cumulative_ids - {None})),
        ]:
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def approx_price_quantiles(rows, folder):
    prices = _group_rows(
        query_with_ctes(
            folder,
            "SELECT feed_id, version, price FROM price_records WHERE price IS NOT NULL",
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in prices.items()
    )
    for row in rows:
        _assert_quantiles(prices[row[:2]], [0.01, 0.5, 0.9, 0.99], row[3:])


def approx_arrival_lag(rows, folder):
    lags = _group_rows(
        query_with_ctes(
            folder,
            "SELECT feed_id, greatest(0, visible_ms - mtime_ms) FROM listed WHERE NOT hidden",
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values), max(values)) for key, values in lags.items()
    )
    for row in rows:
        _assert_quantiles(lags[row[:1]], [0.5, 0.9, 0.99], row[3:])


def approx_version_overlap(rows, folder):
    pairs_sql = "SELECT feed_id, version, price || sku FROM price_records WHERE price IS NOT NULL AND sku IS NOT NULL"
    contents = {
        key: set(items)
        for key, items in _group_rows(query_with_ctes(folder, pairs_sql)).items()
    }
    expected_keys = [
        (*a, b[1])
        for a, b in itertools.combinations(sorted(contents), 2)
        if a[0] == b[0]
    ]
    assert sorted(row[:3] for row in rows) == expected_keys
    for feed_id, version_a, version_b, jaccard in rows:
        a, b = contents[feed_id, version_a], contents[feed_id, version_b]
        assert 0 <= jaccard <= 1 and abs(jaccard - len(a & b) / len(a | b)) <= (
            0 if a == b else 0.05
        )


def approx_frequent_misses(rows, folder):
    misses_sql = """SELECT feed_id, sku FROM price_deliveries ANTI JOIN price_lists USING (feed_id, version, sku)
                WHERE sku IS NOT NULL"""
    miss_counts = {
        feed_id: Counter(skus)
        for (feed_id,), skus in _group_rows(query_with_ctes(folder, misses_sql)).items()
    }
    heavy_hitters = {
        (feed, sku)
        for feed, counts in miss_counts.items()
        for sku, n in counts.items()
        if 100 * n >= counts.total()
    }
    assert heavy_hitters <= {row[:2] for row in rows} and len(
        {row[:2] for row in rows}
    ) == len(rows)
    for feed_id, sku, total, estimate in rows:
        assert total == miss_counts[feed_id].total()
        assert (
            200 * miss_counts[feed_id][sku]
            >= total
            >= 200 * abs(estimate - miss_counts[feed_id][sku])
        )


def snapshot_membership_filter(rows, folder):
    exact_membership = {
        row[:4]: row[4]
        for row in query_with_ctes(
            folder,
            "SELECT request_id, feed_id, version, sku, matched FROM priced_requests",
        )
    }
    nonempty_versions = set(
        query_with_ctes(folder, "SELECT DISTINCT feed_id, version FROM price_lists")
    )
    assert Counter(row[:4] for row in rows) == Counter(exact_membership.keys())
    absent_key_results = {}
    for request_id, feed_id, version, sku, might_contain in rows:
        is_present = exact_membership[request_id, feed_id, version, sku]
        if is_present or sku is None or (feed_id, version) not in nonempty_versions:
            assert might_contain is is_present
        else:
            assert (
                absent_key_results.setdefault((feed_id, version, sku), might_contain)
                is might_contain
            )
    assert sum(absent_key_results.values()) <= 0.02 * len(absent_key_results) + 5


def retrain_publish_and_score(rows, folder):
    requests = {
        request.request_id: request for request in read_rows(folder, "requests")
    }.values()
    training_sizes = [
        sum(r.accepted is not None and r.arrived_ms <= at_ms for r in requests)
        for at_ms in RETRAINING_MS
    ]
    model_versions = (
        (r.request_id, sum(at_ms < r.arrived_ms for at_ms in RETRAINING_MS))
        for r in requests
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (request_id, version, training_sizes[version - 1])
        for request_id, version in model_versions
        if version
    )
    assert all(
        0 < probability < 1 and (n_trained or probability == 0.5)
        for _, _, n_trained, probability in rows
    )


def _active_version(feed, versions, time_ms: int) -> int:
    return max(version for version in versions if version <= tick_of(feed, time_ms))


def _group_rows(rows) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def _assert_quantiles(values, probabilities, estimates) -> None:
    assert list(estimates) == sorted(estimates)
    for probability, quantile in zip(probabilities, estimates, strict=True):
        assert quantile in values
        assert (
            sum(value <= quantile for value in values)
            >= (probability - 0.005) * len(values) - 1
        )
        assert (
            sum(value < quantile for value in values)
            <= (probability + 0.005) * len(values) + 1
        )


def _index_by_name(*functions):
    return {function.__name__: function for function in functions}


EXACT_REFERENCES = _index_by_name(
    text_lines,
    union_version_files,
    line_diff,
    skip_seen_files,
    replay_with_incidents,
    incident_impact,
    join_two_snapshots,
    blocklist_filter_stream,
    multi_feed_enrich_stream,
)
TOLERANCE_CHECKS = _index_by_name(
    approx_visitors_per_version,
    approx_price_quantiles,
    approx_arrival_lag,
    approx_version_overlap,
    approx_frequent_misses,
    snapshot_membership_filter,
    retrain_publish_and_score,
)
