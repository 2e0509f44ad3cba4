-- The terms that the other statements build on. They may add further expressions after a comma.
WITH RECURSIVE clock AS (
    SELECT *,
           CAST(ceil(1000 * coalesce(min_remember_s, shared_remember_s, 60) / slide_ms) AS BIGINT) AS w,
           w * slide_ms AS horizon_ms,
           CASE WHEN coalesce(new_files_only, true) THEN start_ms ELSE 0 END AS cutoff_ms
    FROM feeds
), listed AS (
    SELECT *,
           left(path, 1) IN ('.', '_') OR ends_with(path, '._COPYING_') AS hidden,
           greatest(1, CAST(ceil((greatest(mtime_ms, visible_ms) - zero_ms) / slide_ms) AS BIGINT)) AS due,
           zero_ms + due * slide_ms AS due_ms,
           NOT hidden AND due <= last_tick AND mtime_ms > greatest(cutoff_ms, due_ms - horizon_ms) AS taken
    FROM dir_entries JOIN clock USING (feed_id)
    WHERE NOT contains(path, '/')
), admitted AS (
    SELECT *, due AS version FROM listed WHERE taken
), nested AS (
    SELECT *,
           split_part(path, '/', 1) AS folder,
           NOT is_dir AND len(string_split(path, '/')) = 2
               AND left(split_part(path, '/', 2), 1) NOT IN ('.', '_')
               AND NOT ends_with(path, '._COPYING_') AS is_read
    FROM dir_entries
    WHERE contains(path, '/')
), manifest AS (
    SELECT entry_id, feed_id, version, path, mtime_ms, length, CAST(NULL AS BIGINT) AS folder_id
    FROM admitted WHERE NOT is_dir
    UNION ALL
    SELECT n.entry_id, n.feed_id, a.version, n.path, n.mtime_ms, n.length, a.entry_id
    FROM nested n JOIN admitted a ON a.feed_id = n.feed_id AND a.path = n.folder
    WHERE a.is_dir AND n.is_read
), version_ticks AS (
    SELECT feed_id, version FROM admitted UNION SELECT feed_id, 1 FROM feeds
), versions AS (
    SELECT *,
           lead(version) OVER (PARTITION BY feed_id ORDER BY version) AS next_version,
           lag(version) OVER (PARTITION BY feed_id ORDER BY version) AS previous_version,
           coalesce(lead(version) OVER (PARTITION BY feed_id ORDER BY version) - 1, last_tick) AS until_tick,
           zero_ms + version * slide_ms AS version_ms
    FROM version_ticks JOIN clock USING (feed_id)
), ticks AS (
    SELECT feed_id, kind, zero_ms, slide_ms, unnest(generate_series(1, last_tick)) AS tick FROM feeds
), timeline AS (
    SELECT t.feed_id, kind, tick, zero_ms + tick * slide_ms AS tick_ms, max(v.version) AS version
    FROM ticks t JOIN version_ticks v ON v.feed_id = t.feed_id AND v.version <= t.tick
    GROUP BY ALL
), price_records AS (
    SELECT m.feed_id, m.version, p.*
    FROM price_rows p JOIN manifest m USING (entry_id) JOIN feeds f USING (feed_id)
    WHERE f.kind = 'prices'
), price_lists AS (
    SELECT * FROM price_records
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, version, sku ORDER BY entry_id DESC, line_no DESC) = 1
), ticked_deliveries AS (
    SELECT r.*, greatest(1, CAST(ceil((arrived_ms - zero_ms) / slide_ms) AS BIGINT)) AS tick
    FROM requests r JOIN feeds USING (feed_id)
), price_deliveries AS (
    SELECT d.*, t.version FROM ticked_deliveries d JOIN timeline t USING (feed_id, tick) WHERE t.kind = 'prices'
), price_requests AS (
    SELECT DISTINCT * FROM price_deliveries
), priced_requests AS (
    SELECT r.*, p.entry_id IS NOT NULL AS matched, p.price, p.category,
           r.qty * CAST(p.price AS DECIMAL(38, 2)) AS amount
    FROM price_requests r LEFT JOIN price_lists p USING (feed_id, version, sku)
), requests_in_every_feed AS (
    SELECT DISTINCT r.* EXCLUDE (feed_id), v.feed_id, v.kind, v.version
    FROM requests r JOIN versions v
      ON (v.version = 1 OR r.arrived_ms > v.version_ms - v.slide_ms)
     AND r.arrived_ms <= v.zero_ms + v.until_tick * v.slide_ms
    WHERE v.kind IN ('ranges', 'rules', 'weights')
)
