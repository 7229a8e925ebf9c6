-- uses: stop_activity
SELECT feed_id, count(*) AS n_stops, median(stop_lat) AS center_lat, median(stop_lon) AS center_lon
FROM stop_activity
GROUP BY feed_id
