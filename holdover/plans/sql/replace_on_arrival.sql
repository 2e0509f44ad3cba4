SELECT feed_id, version, entry_id, line_no, sku, category, price
FROM price_records JOIN versions USING (feed_id, version)
WHERE next_version IS NULL
