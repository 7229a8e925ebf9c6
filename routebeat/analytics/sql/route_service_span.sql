-- uses: stg_frequencies, service_dates
SELECT
    feed_id, route_id, iso_dia_semana > 5 AS fim_de_semana, min(start_secs) AS first_secs, max(end_secs) AS last_secs,
    min(headway_secs) / 60 AS best_headway_min, max(headway_secs) / 60 AS worst_headway_min,
    (max(end_secs) - min(start_secs)) / 3600 AS span_hours
FROM gtfs_trips
JOIN service_dates USING (feed_id, service_id)
JOIN stg_frequencies USING (feed_id, trip_id)
WHERE route_id IS NOT NULL AND headway_secs > 0 AND end_secs > start_secs
GROUP BY ALL
