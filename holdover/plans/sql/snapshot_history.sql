, marked AS (
    SELECT p.feed_id, p.sku, p.price, p.category, v.version_ms,
           v.zero_ms + v.next_version * v.slide_ms AS next_ms,
           NOT EXISTS (
               SELECT 1 FROM price_lists o
               WHERE o.feed_id = p.feed_id AND o.version = v.previous_version AND o.sku = p.sku
                 AND o.price IS NOT DISTINCT FROM p.price AND o.category IS NOT DISTINCT FROM p.category
           ) AS opens
    FROM price_lists p JOIN versions v USING (feed_id, version)
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed_id, sku ORDER BY version_ms) AS run FROM marked
)
SELECT feed_id, sku, min(version_ms) AS valid_from_ms,
       CASE WHEN count(next_ms) = count(*) THEN max(next_ms) END AS valid_to_ms,
       price, category, count(*) AS n_versions
FROM runs
GROUP BY feed_id, sku, run, price, category
