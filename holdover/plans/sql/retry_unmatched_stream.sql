SELECT r.request_id, r.feed_id, r.tick,
       CASE WHEN p.version IS NOT NULL THEN 'resolved'
            WHEN r.tick + 8 <= f.last_tick THEN 'expired'
            ELSE 'waiting' END AS status,
       p.version AS resolved_version, p.price
FROM priced_requests r JOIN feeds f USING (feed_id)
LEFT JOIN price_lists p ON p.feed_id = r.feed_id AND p.sku = r.sku AND p.version BETWEEN r.tick + 1 AND r.tick + 8
WHERE NOT r.matched AND r.sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY p.version) = 1
