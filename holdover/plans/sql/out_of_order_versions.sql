, published AS (
    SELECT feed_id, version, max(mtime_ms) AS newest_mtime_ms FROM admitted WHERE kind = 'prices' GROUP BY ALL
), edits AS (
    SELECT feed_id, version, sku, max(changed_at) AS edited FROM price_records GROUP BY ALL
), setbacks AS (
    SELECT e.feed_id, e.version, count(DISTINCT e.sku) AS n
    FROM edits e JOIN edits o
      ON o.feed_id = e.feed_id AND o.sku = e.sku AND o.version < e.version AND o.edited > e.edited
    GROUP BY ALL
)
SELECT p.feed_id, p.version, p.newest_mtime_ms,
       (SELECT max(o.newest_mtime_ms) FROM published o WHERE o.feed_id = p.feed_id AND o.version <= p.version)
           - p.newest_mtime_ms AS behind_ms,
       coalesce(n, 0) AS n_regressed
FROM published p LEFT JOIN setbacks USING (feed_id, version)
