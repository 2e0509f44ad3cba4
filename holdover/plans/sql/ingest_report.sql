, arrivals AS (
    SELECT feed_id, version AS tick, list(path ORDER BY encode(path)) AS paths FROM admitted GROUP BY ALL
), sizes AS (
    SELECT feed_id, version, count(*) AS n FROM price_records GROUP BY ALL
)
SELECT feed_id, tick, version, coalesce(len(paths), 0) AS n_new_files, coalesce(paths, []) AS new_files,
       coalesce(n, 0) AS n_rows
FROM timeline LEFT JOIN arrivals USING (feed_id, tick) LEFT JOIN sizes USING (feed_id, version)
WHERE kind = 'prices'
