SELECT a.entry_id, a.feed_id, a.path, a.version,
       count(*) FILTER (n.is_read) AS n_files,
       CAST(coalesce(sum(n.length) FILTER (n.is_read), 0) AS BIGINT) AS n_bytes,
       count(*) FILTER (NOT n.is_read) AS n_ignored,
       min(n.mtime_ms) FILTER (n.is_read) AS oldest_mtime_ms
FROM admitted a LEFT JOIN nested n ON n.feed_id = a.feed_id AND n.folder = a.path
WHERE a.is_dir
GROUP BY ALL
