, periods AS (
    SELECT f.feed_id, min(a.version) AS first_admitting_tick,
           coalesce(min(a.version) - 1, f.last_tick) AS n_bootstrap_ticks
    FROM feeds f LEFT JOIN admitted a USING (feed_id)
    GROUP BY f.feed_id, f.last_tick
)
SELECT p.feed_id, first_admitting_tick IS DISTINCT FROM 1 AS starts_empty, first_admitting_tick,
       n_bootstrap_ticks, count(DISTINCT d.request_id) AS n_requests
FROM periods p LEFT JOIN ticked_deliveries d ON d.feed_id = p.feed_id AND d.tick <= p.n_bootstrap_ticks
GROUP BY ALL
