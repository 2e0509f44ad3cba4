SELECT DISTINCT c.entry_id, c.kind, c.at_ms, m.feed_id, m.version,
       greatest(1, CAST(ceil((c.at_ms - v.zero_ms) / v.slide_ms) AS BIGINT)) AS tick,
       CASE WHEN tick <= m.version THEN 'before_read'
            WHEN v.next_version IS NULL OR tick < v.next_version THEN 'in_force'
            WHEN tick <= v.next_version + v.w - 1 THEN 'retained'
            ELSE 'released' END AS impact
FROM entry_changes c JOIN manifest m USING (entry_id) JOIN versions v USING (feed_id, version)
