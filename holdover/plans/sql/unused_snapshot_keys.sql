SELECT feed_id, sku, count(DISTINCT version) AS n_versions, count(*) AS n_ticks,
       bool_or(tick = last_tick) AS still_listed
FROM price_lists p JOIN timeline USING (feed_id, version) JOIN feeds USING (feed_id)
WHERE NOT EXISTS (SELECT 1 FROM priced_requests r WHERE r.feed_id = p.feed_id AND r.sku = p.sku AND r.matched)
GROUP BY ALL
