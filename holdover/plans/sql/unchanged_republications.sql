, contents AS (
    SELECT feed_id, version, count(*) AS n_rows,
           list_sort(list(struct_pack(sku, title, category, price, replaced_by, changed_at, tags, pack))) AS records
    FROM price_records
    GROUP BY ALL
), snapshots AS (
    SELECT feed_id, version, previous_version, coalesce(n_rows, 0) AS n_rows, records
    FROM versions LEFT JOIN contents USING (feed_id, version)
    WHERE kind = 'prices'
)
SELECT s.feed_id, s.version, s.n_rows, max(o.version) AS same_as,
       CASE WHEN same_as IS NULL THEN 'new' WHEN same_as = s.previous_version THEN 'unchanged' ELSE 'rollback' END AS status
FROM snapshots s LEFT JOIN snapshots o
  ON o.feed_id = s.feed_id AND o.version < s.version AND o.records IS NOT DISTINCT FROM s.records
GROUP BY s.feed_id, s.version, s.n_rows, s.previous_version
