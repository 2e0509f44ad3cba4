, chunks AS (
    SELECT feed_id, split_part(path, '-chunk-', 1) AS export_name, length, CASE WHEN taken THEN due END AS version
    FROM listed
    WHERE NOT hidden AND NOT is_dir AND contains(path, '-chunk-')
), marked AS (
    SELECT *, coalesce(version = max(version) OVER (PARTITION BY feed_id, export_name), false) AS survives
    FROM chunks
)
SELECT feed_id, export_name, count(*) AS n_files, count(version) AS n_admitted,
       count(DISTINCT version) AS n_versions, min(version) AS first_version, max(version) AS last_version,
       count(*) FILTER (survives) AS n_surviving,
       CAST(sum(length) FILTER (NOT survives) AS BIGINT) AS lost_bytes
FROM marked
GROUP BY feed_id, export_name
HAVING n_versions > 1 OR n_admitted BETWEEN 1 AND n_files - 1
