SELECT feed_id, tick, tick_ms, version, tick - version AS idle_ticks FROM timeline
