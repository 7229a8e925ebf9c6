-- uses: fct_route_day, dim_weather
WITH orphans (feed_id, check_name, missing_value) AS (
    SELECT feed_id, 'trips.route_id', route_id FROM gtfs_trips ANTI JOIN gtfs_routes USING (feed_id, route_id)
    UNION ALL
    SELECT feed_id, 'trips.service_id', service_id FROM gtfs_trips ANTI JOIN gtfs_calendar USING (feed_id, service_id)
    UNION ALL
    SELECT feed_id, 'fact.route_id', route_id FROM fct_route_day ANTI JOIN gtfs_routes USING (feed_id, route_id)
    UNION ALL
    SELECT feed_id, 'fact.data', data::varchar
    FROM fct_route_day LEFT JOIN feeds USING (feed_id) ANTI JOIN dim_weather USING (estacao, data)
)
SELECT feed_id, check_name, missing_value, count(*) AS n_rows
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
