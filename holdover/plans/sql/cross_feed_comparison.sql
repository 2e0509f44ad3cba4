, instants AS (
    SELECT min(zero_ms) + 3600000 * unnest([6, 12, 18, 24]) AS at_ms FROM feeds WHERE kind = 'prices'
), served AS (
    SELECT at_ms, feed_id, max(version) AS version FROM instants JOIN versions ON version_ms <= at_ms GROUP BY ALL
)
SELECT at_ms, sku, count(*) AS n_feeds, min(price) AS min_price, max(price) AS max_price,
       first(feed_id ORDER BY price, feed_id) AS cheapest_feed_id,
       first(version ORDER BY price, feed_id) AS cheapest_version
FROM served JOIN price_lists USING (feed_id, version)
WHERE price IS NOT NULL
GROUP BY ALL
