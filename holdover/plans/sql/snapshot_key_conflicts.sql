SELECT feed_id, version, sku, count(*) AS n_records, count(DISTINCT entry_id) AS n_files,
       min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT coalesce(CAST(price AS VARCHAR), 'none')) > 1 AS conflicting
FROM price_records
WHERE sku IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
