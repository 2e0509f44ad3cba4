, timely AS (
    SELECT entry_id, feed_id, path, due AS tick, hidden FROM listed
    WHERE due <= last_tick AND mtime_ms > cutoff_ms AND mtime_ms > due_ms - horizon_ms
)
SELECT 'default' AS filter_name, * EXCLUDE (hidden) FROM timely WHERE NOT starts_with(path, '.')
UNION ALL
SELECT 'strict', * EXCLUDE (hidden) FROM timely WHERE NOT hidden
UNION ALL
SELECT 'custom', * EXCLUDE (hidden) FROM timely WHERE ends_with(path, '.parquet') OR ends_with(path, '.txt')
