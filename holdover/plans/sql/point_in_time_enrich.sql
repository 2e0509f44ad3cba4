, served AS (
    SELECT r.request_id, r.feed_id, r.sku, max(v.version) AS version,
           min(r.event_ms - v.version_ms) AS version_age_ms
    FROM requests r JOIN feeds f USING (feed_id)
    LEFT JOIN versions v ON v.feed_id = r.feed_id AND v.version_ms <= r.event_ms
    WHERE f.kind = 'prices'
    GROUP BY ALL
)
SELECT request_id, feed_id, version, version_age_ms, entry_id IS NOT NULL AS matched, price
FROM served LEFT JOIN price_lists USING (feed_id, version, sku)
