SELECT feed_id, stop_id, count(*) AS n_passagens FROM gtfs_stop_times WHERE stop_id IS NOT NULL GROUP BY ALL
