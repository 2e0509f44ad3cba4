, weights AS (
    SELECT m.feed_id, m.version, w.feature, w.weight FROM weight_rows w JOIN manifest m USING (entry_id)
), features AS (
    SELECT request_id, feed_id, version, unnest(['bias', 'channel=' || channel, 'sku=' || sku]) AS feature
    FROM requests_in_every_feed
    WHERE kind = 'weights'
)
SELECT request_id, feed_id AS model_feed_id, version, count(weight) AS n_weights,
       1 / (1 + exp(-sum(weight))) AS score
FROM features LEFT JOIN weights USING (feed_id, version, feature)
GROUP BY ALL
