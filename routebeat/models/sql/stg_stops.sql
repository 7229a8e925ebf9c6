SELECT feed_id, stop_id, stop_name, as_number(stop_lat) AS stop_lat, as_number(stop_lon) AS stop_lon
FROM gtfs_stops
