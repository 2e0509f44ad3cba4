, totals AS (
    SELECT feed_id, tick, category, count(*) AS n_requests, count(amount) AS n_valued,
           coalesce(sum(amount), 0) AS revenue
    FROM priced_requests
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY feed_id, category ORDER BY tick) AS running_revenue FROM totals
