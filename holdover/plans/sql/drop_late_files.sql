SELECT entry_id, feed_id, due AS tick, due_ms - mtime_ms AS age_ms, horizon_ms, age_ms >= horizon_ms AS dropped
FROM listed
WHERE NOT hidden AND due <= last_tick AND mtime_ms > cutoff_ms AND due_ms - mtime_ms >= slide_ms
