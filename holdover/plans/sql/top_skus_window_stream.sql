, totals AS (
    SELECT t.feed_id, t.tick, r.sku, sum(r.amount) AS revenue, count(*) AS n_requests
    FROM timeline t JOIN priced_requests r ON r.feed_id = t.feed_id AND r.tick BETWEEN t.tick - 3 AND t.tick
    WHERE r.amount IS NOT NULL
    GROUP BY ALL
)
SELECT feed_id, tick, row_number() OVER (PARTITION BY feed_id, tick ORDER BY revenue DESC, encode(sku)) AS place,
       sku, revenue, n_requests
FROM totals
QUALIFY place <= 10
