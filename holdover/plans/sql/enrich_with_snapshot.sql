SELECT request_id, feed_id, tick, version, entry_id, line_no, category, price
FROM price_deliveries LEFT JOIN price_records USING (feed_id, version, sku)
