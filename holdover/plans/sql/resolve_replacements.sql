-- Walks backwards from the ends of the chains. A sku that is never reached is in or before a cycle.
, walks AS (
    SELECT p.feed_id, p.version, p.sku, CASE WHEN e.sku IS NULL THEN 'dangling' ELSE 'resolved' END AS status,
           p.replaced_by AS final_sku, CAST(1 AS BIGINT) AS n_hops, e.price AS final_price
    FROM price_lists p LEFT JOIN price_lists e
      ON e.feed_id = p.feed_id AND e.version = p.version AND e.sku = p.replaced_by
    WHERE p.replaced_by IS NOT NULL AND e.replaced_by IS NULL
    UNION ALL
    SELECT p.feed_id, p.version, p.sku, w.status, w.final_sku, w.n_hops + 1, w.final_price
    FROM walks w JOIN price_lists p ON p.feed_id = w.feed_id AND p.version = w.version AND p.replaced_by = w.sku
)
SELECT feed_id, version, sku, coalesce(status, 'cycle') AS status, final_sku, n_hops, final_price
FROM price_lists LEFT JOIN walks USING (feed_id, version, sku)
WHERE replaced_by IS NOT NULL
