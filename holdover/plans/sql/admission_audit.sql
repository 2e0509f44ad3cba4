SELECT entry_id, feed_id, path,
       CASE WHEN hidden THEN 'filtered'
            WHEN due > last_tick THEN 'pending'
            WHEN mtime_ms <= cutoff_ms THEN 'pre_existing'
            WHEN NOT taken THEN 'too_old'
            ELSE 'admitted' END AS verdict,
       CASE WHEN taken THEN due END AS version
FROM listed
