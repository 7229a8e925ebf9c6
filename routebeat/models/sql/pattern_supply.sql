-- uses: stg_frequencies
WITH windows AS (
    SELECT feed_id, trip_id, headway_secs, (end_secs - start_secs)::double AS duration
    FROM stg_frequencies
    WHERE headway_secs > 0
),
timed AS (
    SELECT
        feed_id, trip_id, sum(duration / headway_secs) AS departures,
        CASE WHEN sum(duration) > 0 THEN sum(duration * headway_secs) / sum(duration) END AS headway_med_secs
    FROM windows
    GROUP BY ALL
),
calls AS (SELECT feed_id, trip_id, count(*) AS n_calls FROM gtfs_stop_times GROUP BY ALL)
SELECT
    feed_id, trip_id, route_id, service_id, coalesce(n_calls, 0) AS n_paradas,
    coalesce(departures, 0) AS partidas_dia, headway_med_secs
FROM gtfs_trips
LEFT JOIN timed USING (feed_id, trip_id)
LEFT JOIN calls USING (feed_id, trip_id)
