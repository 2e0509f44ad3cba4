, entries AS (
    SELECT feed_id, version, count(*) AS n_entries, max(mtime_ms) AS newest_mtime_ms FROM admitted GROUP BY ALL
), files AS (
    SELECT feed_id, version, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS n_bytes FROM manifest GROUP BY ALL
)
SELECT feed_id, version, next_version, coalesce(n_entries, 0) AS n_entries, coalesce(n_files, 0) AS n_files,
       coalesce(n_bytes, 0) AS n_bytes, newest_mtime_ms
FROM versions LEFT JOIN entries USING (feed_id, version) LEFT JOIN files USING (feed_id, version)
