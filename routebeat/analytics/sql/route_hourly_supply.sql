-- uses: stg_frequencies, service_dates, fct_route_day
WITH window_hours AS (
    SELECT *, unnest(range(floor(start_secs / 3600)::bigint, ceil(end_secs / 3600)::bigint)) AS service_hour
    FROM stg_frequencies
    WHERE headway_secs > 0 AND end_secs > start_secs
),
totals AS (
    SELECT
        feed_id, route_id, iso_dia_semana > 5 AS fim_de_semana, ((service_hour % 24 + 24) % 24)::int AS hora,
        sum((least(end_secs, 3600 * (service_hour + 1)) - greatest(start_secs, 3600 * service_hour)) / headway_secs)
            AS departures
    FROM gtfs_trips
    JOIN service_dates USING (feed_id, service_id)
    JOIN window_hours USING (feed_id, trip_id)
    GROUP BY ALL
),
days AS (
    SELECT feed_id, route_id, iso_dia_semana > 5 AS fim_de_semana, count(*) AS n_dias FROM fct_route_day GROUP BY ALL
)
SELECT feed_id, route_id, fim_de_semana, hora, n_dias, departures / n_dias AS partidas_media
FROM totals
JOIN days USING (feed_id, route_id, fim_de_semana)
