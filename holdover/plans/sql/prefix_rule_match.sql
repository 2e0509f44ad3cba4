, rules AS (
    SELECT m.feed_id, m.version, r.* FROM rule_rows r JOIN manifest m USING (entry_id) WHERE decision IS NOT NULL
), asked AS (
    SELECT * FROM requests_in_every_feed WHERE kind = 'rules'
), winners AS (
    SELECT request_id, feed_id, prefix, decision
    FROM asked JOIN rules USING (feed_id, version)
    WHERE (route = prefix OR starts_with(route, prefix || '/')) AND (min_qty IS NULL OR min_qty <= qty)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, feed_id ORDER BY strlen(prefix) DESC, entry_id DESC, line_no DESC
    ) = 1
)
SELECT request_id, feed_id AS rule_feed_id, version, prefix, decision
FROM asked LEFT JOIN winners USING (request_id, feed_id)
