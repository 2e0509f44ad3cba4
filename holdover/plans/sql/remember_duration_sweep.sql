, candidates AS (
    SELECT feed_id, slide_ms, CAST(unnest([60, 600, 3600, 7200, 21600, 86400]) AS BIGINT) AS remember_s FROM feeds
), trials AS (
    SELECT *, CAST(ceil(1000 * remember_s / slide_ms) AS BIGINT) * slide_ms AS horizon_ms FROM candidates
), outcomes AS (
    SELECT t.feed_id, t.remember_s, t.horizon_ms, e.due, e.mtime_ms > e.due_ms - t.horizon_ms AS kept
    FROM trials t LEFT JOIN listed e
      ON e.feed_id = t.feed_id AND NOT e.hidden AND e.due <= e.last_tick AND e.mtime_ms > e.cutoff_ms
)
SELECT feed_id, remember_s, horizon_ms,
       count(*) FILTER (kept) AS n_admitted,
       count(*) FILTER (NOT kept) AS n_too_old,
       1 + count(DISTINCT due) FILTER (kept AND due != 1) AS n_versions
FROM outcomes
GROUP BY ALL
