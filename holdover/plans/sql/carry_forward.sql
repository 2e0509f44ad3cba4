SELECT feed_id, tick, version, tick != version AS carried,
       count(entry_id) AS n_rows, count(DISTINCT sku) AS n_skus, coalesce(sum(price), 0) AS total_price
FROM timeline LEFT JOIN price_records USING (feed_id, version)
WHERE kind = 'prices'
GROUP BY ALL
