SELECT r.request_id, r.feed_id, r.version AS served_version, t.version AS proper_version,
       r.price AS served_price, p.price AS proper_price,
       r.qty * CAST(p.price - r.price AS DECIMAL(38, 2)) AS correction
FROM priced_requests r JOIN feeds f USING (feed_id)
JOIN timeline t
  ON t.feed_id = r.feed_id AND t.tick = greatest(1, CAST(ceil((r.event_ms - f.zero_ms) / f.slide_ms) AS BIGINT))
LEFT JOIN price_lists p ON p.feed_id = r.feed_id AND p.version = t.version AND p.sku = r.sku
WHERE r.event_ms < r.arrived_ms AND r.price IS DISTINCT FROM p.price
