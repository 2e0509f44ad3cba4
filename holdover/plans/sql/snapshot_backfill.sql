, records AS (
    SELECT 'prices' AS kind, entry_id FROM price_rows
    UNION ALL SELECT 'ranges', entry_id FROM range_rows
    UNION ALL SELECT 'rules', entry_id FROM rule_rows
    UNION ALL SELECT 'weights', entry_id FROM weight_rows
), file_sizes AS (
    SELECT kind, entry_id, count(*) AS n FROM records GROUP BY ALL
)
SELECT feed_id, version, until_tick, count(m.entry_id) AS n_files,
       CAST(coalesce(sum(m.length), 0) AS BIGINT) AS n_bytes, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM versions LEFT JOIN manifest m USING (feed_id, version) LEFT JOIN file_sizes USING (kind, entry_id)
WHERE kind IN ('prices', 'ranges', 'rules', 'weights')
GROUP BY ALL
