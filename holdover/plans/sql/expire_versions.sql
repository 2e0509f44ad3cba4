, cases AS (
    SELECT *, CAST(unnest([0, 12]) AS BIGINT) AS window_ticks FROM versions
)
SELECT feed_id, window_ticks, version, next_version,
       next_version + greatest(w, window_ticks) - 1 AS release_tick,
       coalesce(release_tick <= last_tick, false) AS expired,
       (SELECT count(*) FROM admitted a WHERE a.feed_id = c.feed_id AND a.version = c.version) AS n_paths
FROM cases c
