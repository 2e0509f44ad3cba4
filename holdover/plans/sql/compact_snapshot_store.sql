, retained AS (
    SELECT feed_id, version, min(tick) AS from_tick, max(tick) AS until_tick
    FROM timeline t JOIN clock USING (feed_id)
    WHERE t.kind = 'prices' AND tick > last_tick - greatest(w, ceil(28800000 / slide_ms))
    GROUP BY ALL
)
SELECT feed_id, version, from_tick, until_tick, count(entry_id) AS n_rows, coalesce(sum(price), 0) AS total_price
FROM retained LEFT JOIN price_records USING (feed_id, version)
GROUP BY ALL
