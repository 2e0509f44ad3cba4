, totals AS (
    SELECT feed_id, sku, tick, version, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units
    FROM price_requests
    WHERE sku IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, CAST(sum(o.units) AS BIGINT) AS running_units
FROM totals t JOIN totals o ON o.feed_id = t.feed_id AND o.sku = t.sku AND o.tick BETWEEN t.version AND t.tick
GROUP BY ALL
