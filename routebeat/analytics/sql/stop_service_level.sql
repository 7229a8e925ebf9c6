-- uses: pattern_supply, service_dates, stop_passages
WITH served AS (
    SELECT
        feed_id, stop_id, sum(partidas_dia * n_dates) AS departures,
        count(DISTINCT route_id) FILTER (round(partidas_dia * n_dates, 6) > 0) AS n_routes
    FROM gtfs_stop_times
    JOIN pattern_supply USING (feed_id, trip_id)
    JOIN (SELECT feed_id, service_id, count(*) AS n_dates FROM service_dates GROUP BY ALL) USING (feed_id, service_id)
    GROUP BY feed_id, stop_id
)
SELECT
    feed_id, stop_id, n_passagens, coalesce(n_routes, 0) AS n_linhas,
    round((coalesce(departures, 0) / 365)::decimal(38, 6), 2)::double AS partidas_por_dia
FROM stop_passages
LEFT JOIN served USING (feed_id, stop_id)
