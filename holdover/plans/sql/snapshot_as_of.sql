, moments AS (
    SELECT feed_id, zero_ms, CAST(unnest([5, 360, 730, 1080]) AS BIGINT) AS as_of_minutes FROM feeds
), served AS (
    SELECT as_of_minutes, feed_id, max(tick) AS tick, max(version) AS version
    FROM moments JOIN timeline USING (feed_id)
    WHERE tick_ms <= zero_ms + 60000 * as_of_minutes
    GROUP BY ALL
)
SELECT as_of_minutes, feed_id, tick, version, entry_id, line_no, sku, price
FROM served JOIN price_records USING (feed_id, version)
