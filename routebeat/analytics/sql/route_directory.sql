-- uses: route_typical_supply
WITH route_names AS (
    SELECT feed_id, route_short_name AS name, min(route_id) AS route_id, count(DISTINCT route_id) AS n_routes
    FROM gtfs_routes
    WHERE route_short_name IS NOT NULL AND route_id IS NOT NULL
    GROUP BY feed_id, route_short_name
)
SELECT
    feed_id, name AS route_short_name, (row_number() OVER (PARTITION BY feed_id ORDER BY name))::int AS list_no,
    route_id, n_routes, oferta_tipica
FROM route_names
JOIN route_typical_supply USING (feed_id, route_id)
