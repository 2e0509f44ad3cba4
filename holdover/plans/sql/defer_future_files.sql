, sighted AS (
    SELECT *, greatest(1, CAST(ceil((visible_ms - zero_ms) / slide_ms) AS BIGINT)) AS seen_tick
    FROM listed WHERE NOT hidden
)
SELECT entry_id, feed_id, seen_tick, due AS due_tick, due - seen_tick AS ticks_waited,
       CASE WHEN due > last_tick THEN 'pending'
            WHEN mtime_ms <= cutoff_ms THEN 'pre_existing'
            ELSE 'admitted' END AS status
FROM sighted
WHERE seen_tick <= last_tick AND mtime_ms > zero_ms + seen_tick * slide_ms
