, earlier AS (
    SELECT feed_id, next_version AS version, sku, price, category
    FROM price_lists JOIN versions USING (feed_id, version)
    WHERE next_version IS NOT NULL
)
SELECT feed_id, version, sku,
       CASE WHEN o.sku IS NULL THEN 'insert' WHEN n.sku IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.price AS old_price, n.price AS new_price, o.category AS old_category, n.category AS new_category
FROM earlier o FULL JOIN price_lists n USING (feed_id, version, sku)
WHERE o.sku IS DISTINCT FROM n.sku OR o.price IS DISTINCT FROM n.price OR o.category IS DISTINCT FROM n.category
