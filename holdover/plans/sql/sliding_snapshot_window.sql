SELECT e.feed_id, e.tick AS end_tick, p.sku, count(*) AS n_ticks,
       min(p.price) AS min_price, max(p.price) AS max_price, avg(p.price) AS avg_price
FROM timeline e
JOIN timeline t ON t.feed_id = e.feed_id AND t.tick BETWEEN e.tick - 11 AND e.tick
JOIN price_lists p ON p.feed_id = t.feed_id AND p.version = t.version
WHERE e.tick % 6 = 0
GROUP BY ALL
