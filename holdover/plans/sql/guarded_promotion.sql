, counts AS (
    SELECT feed_id, version, coalesce(previous_version, 0) AS previous, count(entry_id) AS n_rows,
           count(entry_id) FILTER (sku IS NULL OR price IS NULL OR price < 0) AS n_bad
    FROM versions LEFT JOIN price_records USING (feed_id, version)
    WHERE kind = 'prices'
    GROUP BY ALL
), judged (feed_id, version, n_rows, n_bad, verdict, serving_version, basis) AS (
    SELECT feed_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, '', NULL::BIGINT, 0::BIGINT FROM feeds
    UNION ALL
    SELECT c.feed_id, c.version, c.n_rows, c.n_bad,
           CASE WHEN c.n_rows = 0 THEN 'empty'
                WHEN 10 * c.n_bad > c.n_rows THEN 'dirty'
                WHEN 2 * c.n_rows < j.basis THEN 'shrunk'
                ELSE 'promoted' END AS outcome,
           CASE WHEN outcome = 'promoted' THEN c.version ELSE j.serving_version END,
           CASE WHEN outcome = 'promoted' THEN c.n_rows ELSE j.basis END
    FROM judged j JOIN counts c ON c.feed_id = j.feed_id AND c.previous = j.version
)
SELECT * EXCLUDE (basis) FROM judged WHERE version > 0
