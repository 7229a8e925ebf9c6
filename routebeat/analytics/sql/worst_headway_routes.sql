-- uses: mart_supply_route, listed_routes
SELECT
    feed_id, (row_number() OVER (PARTITION BY feed_id ORDER BY headway_med_min DESC, route_id))::int AS rank_no,
    route_id, route_short_name, headway_med_min, media_viagens_dia
FROM mart_supply_route
JOIN listed_routes USING (feed_id, route_id)
WHERE headway_med_min IS NOT NULL
QUALIFY rank_no <= 10
