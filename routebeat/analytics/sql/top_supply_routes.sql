-- uses: mart_supply_route, listed_routes
SELECT
    feed_id, (row_number() OVER (PARTITION BY feed_id ORDER BY media_viagens_dia DESC, route_id))::int AS rank_no,
    route_id, route_short_name, media_viagens_dia, headway_med_min
FROM mart_supply_route
JOIN listed_routes USING (feed_id, route_id)
QUALIFY rank_no <= 10
