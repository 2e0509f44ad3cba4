, positions AS (
    SELECT t.feed_id, t.tick, t.version, r.sku,
           CAST(sum(r.qty) AS BIGINT) AS held,
           CAST(coalesce(sum(r.qty) FILTER (r.tick < t.tick), 0) AS BIGINT) AS held_before
    FROM timeline t JOIN price_requests r ON r.feed_id = t.feed_id AND r.tick <= t.tick
    WHERE r.sku IS NOT NULL AND r.qty IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT feed_id, tick, version,
           count(*) FILTER (held <> 0) AS n_positions,
           count(*) FILTER (held <> 0 AND price IS NULL) AS n_unpriced,
           coalesce(sum(held * price), 0) AS total_value,
           coalesce(sum(held_before * price), 0) AS carried_value
    FROM timeline LEFT JOIN positions USING (feed_id, tick, version) LEFT JOIN price_lists USING (feed_id, version, sku)
    WHERE kind = 'prices'
    GROUP BY ALL
)
SELECT * EXCLUDE (carried_value),
       carried_value - lag(total_value, 1, 0) OVER (PARTITION BY feed_id ORDER BY tick) AS revaluation
FROM valued
