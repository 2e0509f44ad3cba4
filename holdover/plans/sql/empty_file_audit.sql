SELECT m.entry_id, m.feed_id, m.path, m.version,
       NOT EXISTS (
           SELECT 1 FROM manifest o WHERE o.feed_id = m.feed_id AND o.version = m.version AND o.length != 0
       ) AS blanks_snapshot,
       (SELECT count(*) FROM timeline t WHERE t.feed_id = m.feed_id AND t.version = m.version) AS n_ticks
FROM manifest m
WHERE m.length = 0
