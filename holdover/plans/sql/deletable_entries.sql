, reasons AS (
    SELECT e.entry_id, e.feed_id, e.path, e.is_dir, e.length,
           CASE WHEN e.taken AND v.next_version + e.w - 1 <= e.last_tick THEN 'released'
                WHEN NOT e.hidden AND NOT e.taken THEN 'rejected'
                WHEN e.hidden AND e.mtime_ms <= e.zero_ms + (e.last_tick - e.w) * e.slide_ms THEN 'leftover'
           END AS reason
    FROM listed e LEFT JOIN versions v ON v.feed_id = e.feed_id AND v.version = e.due
    WHERE e.due <= e.last_tick
)
SELECT r.entry_id, r.feed_id, r.path, r.reason, 1 + count(n.entry_id) AS n_entries,
       CAST(min(r.length) + coalesce(sum(n.length), 0) AS BIGINT) AS n_bytes
FROM reasons r LEFT JOIN nested n ON n.feed_id = r.feed_id AND n.folder = r.path AND r.is_dir
WHERE r.reason IS NOT NULL
GROUP BY ALL
