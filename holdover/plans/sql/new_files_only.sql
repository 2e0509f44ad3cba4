SELECT entry_id, feed_id, due AS tick, start_ms - mtime_ms AS age_ms,
       due <= last_tick AND mtime_ms > 0 AND mtime_ms > due_ms - horizon_ms AS loads_if_off,
       taken AS admitted
FROM listed
WHERE NOT hidden AND mtime_ms <= start_ms
