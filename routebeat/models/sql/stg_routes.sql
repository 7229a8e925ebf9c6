SELECT feed_id, route_id, route_short_name, route_long_name, as_integer(route_type) AS route_type
FROM gtfs_routes
