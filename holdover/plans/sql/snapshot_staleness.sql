, dated AS (
    SELECT v.feed_id, v.version, coalesce(max(a.mtime_ms), v.start_ms) AS data_ms
    FROM versions v LEFT JOIN admitted a USING (feed_id, version)
    GROUP BY v.feed_id, v.version, v.start_ms
)
SELECT feed_id, version, data_ms, count(DISTINCT tick) AS n_ticks, max(tick_ms - data_ms) AS max_age_ms,
       count(DISTINCT tick) FILTER (tick_ms - data_ms > 7200000) AS n_stale_ticks,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (tick_ms - data_ms > 7200000) AS n_stale_requests
FROM timeline JOIN dated USING (feed_id, version) LEFT JOIN ticked_deliveries USING (feed_id, tick)
GROUP BY feed_id, version, data_ms
