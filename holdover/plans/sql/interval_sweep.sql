, trials AS (
    SELECT feed_id, zero_ms + last_tick * slide_ms AS end_ms,
           1000 * coalesce(min_remember_s, shared_remember_s, 60) AS remember_ms,
           CAST(unnest([10000, 60000, 300000, 900000, 3600000]) AS BIGINT) AS step
    FROM feeds
), outcomes AS (
    SELECT t.feed_id, step, CAST(ceil(remember_ms / step) AS BIGINT) * step AS reach_ms,
           greatest(mtime_ms, visible_ms) AS ready_ms,
           greatest(1, CAST(ceil((ready_ms - zero_ms) / step) AS BIGINT)) AS tick,
           zero_ms + tick * step AS tick_ms,
           CASE WHEN tick_ms <= end_ms THEN mtime_ms > tick_ms - reach_ms END AS kept
    FROM trials t LEFT JOIN listed e ON e.feed_id = t.feed_id AND NOT e.hidden AND e.mtime_ms > e.cutoff_ms
)
SELECT feed_id, step AS slide_ms, reach_ms AS horizon_ms,
       count(*) FILTER (kept) AS n_admitted,
       count(*) FILTER (NOT kept) AS n_too_old,
       1 + count(DISTINCT tick) FILTER (kept AND tick != 1) AS n_versions,
       CAST(coalesce(sum(tick_ms - ready_ms) FILTER (kept), 0) AS BIGINT) AS total_wait_ms
FROM outcomes
GROUP BY ALL
