-- uses: dim_route
SELECT feed_id, route_id, min(route_short_name) AS route_short_name, min(modo) AS modo
FROM dim_route
WHERE route_id IS NOT NULL
GROUP BY feed_id, route_id
