SELECT r.request_id, r.feed_id, r.version, p.version AS source_version, p.price,
       coalesce(p.version < r.version, false) AS is_fallback
FROM price_requests r LEFT JOIN price_records p
  ON p.feed_id = r.feed_id AND p.sku = r.sku AND p.version <= r.version AND p.price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY p.version DESC, p.entry_id DESC, p.line_no DESC) = 1
