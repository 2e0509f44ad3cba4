SELECT feed_id, sku, price, CAST(1 AS BIGINT) AS n_versions
FROM price_lists JOIN versions USING (feed_id, version)
WHERE next_version IS NULL
