SELECT request_id, feed_id, tick, version, matched, price, amount FROM priced_requests
