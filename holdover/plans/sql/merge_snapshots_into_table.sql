, steps AS (
    SELECT feed_id, sku, version, next_version, price, category,
           row_number() OVER by_sku > 1 AND (
               price IS DISTINCT FROM lag(price) OVER by_sku OR category IS DISTINCT FROM lag(category) OVER by_sku
           ) AS updates
    FROM price_lists JOIN versions USING (feed_id, version)
    WINDOW by_sku AS (PARTITION BY feed_id, sku ORDER BY version)
)
SELECT feed_id, sku, last(price ORDER BY version) AS price, last(category ORDER BY version) AS category,
       min(version) AS first_version, max(version) AS last_version,
       last(next_version ORDER BY version) AS deleted_version, count(*) FILTER (updates) AS n_updates
FROM steps
GROUP BY feed_id, sku
