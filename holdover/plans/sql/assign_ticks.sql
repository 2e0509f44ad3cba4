SELECT entry_id, feed_id, greatest(mtime_ms, visible_ms) AS ready_ms, due AS tick, due_ms AS tick_ms,
       due_ms - ready_ms AS wait_ms
FROM listed
