, misses AS (
    SELECT r.request_id, r.feed_id, r.version, r.sku,
           max(p.version) FILTER (p.version < r.version) AS last_version,
           min(p.version) FILTER (p.version > r.version) AS next_version
    FROM priced_requests r LEFT JOIN price_lists p ON p.feed_id = r.feed_id AND p.sku = r.sku
    WHERE NOT r.matched
    GROUP BY r.request_id, r.feed_id, r.version, r.sku
)
SELECT *,
       CASE WHEN sku IS NULL THEN 'no_sku'
            WHEN NOT EXISTS (
                SELECT 1 FROM price_records p WHERE p.feed_id = m.feed_id AND p.version = m.version
            ) THEN 'empty_snapshot'
            WHEN last_version IS NOT NULL THEN 'withdrawn'
            WHEN next_version IS NOT NULL THEN 'not_yet'
            ELSE 'unknown' END AS reason
FROM misses m
