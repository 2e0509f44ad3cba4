, ranges AS (
    SELECT m.feed_id, m.version, r.* FROM range_rows r JOIN manifest m USING (entry_id)
)
SELECT q.request_id, q.feed_id AS range_feed_id, q.version, r.first_address, r.last_address, r.area
FROM requests_in_every_feed q LEFT JOIN ranges r
  ON r.feed_id = q.feed_id AND r.version = q.version AND q.address BETWEEN r.first_address AND r.last_address
WHERE q.kind = 'ranges'
QUALIFY row_number() OVER (
    PARTITION BY q.request_id, q.feed_id
    ORDER BY CAST(r.last_address AS HUGEINT) - r.first_address, r.entry_id DESC, r.line_no DESC
) = 1
