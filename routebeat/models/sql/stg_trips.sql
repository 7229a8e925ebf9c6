SELECT feed_id, trip_id, route_id, service_id, trip_headsign, as_integer(direction_id) AS direction_id
FROM gtfs_trips
