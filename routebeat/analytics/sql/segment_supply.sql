-- uses: timed_calls, pattern_supply, service_dates, dim_stop
WITH trips AS (
    SELECT feed_id, trip_id, sum(partidas_dia * n_dates) AS weight, list(route_id) AS routes
    FROM pattern_supply
    LEFT JOIN (SELECT feed_id, service_id, count(*) AS n_dates FROM service_dates GROUP BY ALL) USING (feed_id, service_id)
    GROUP BY feed_id, trip_id
),
hops AS (
    SELECT
        feed_id, trip_id, stop_id AS from_stop_id, lead(stop_id) OVER along AS to_stop_id,
        lead(arrival_secs) OVER along - departure_secs AS secs
    FROM timed_calls
    WHERE stop_sequence IS NOT NULL
    WINDOW along AS (PARTITION BY feed_id, trip_id ORDER BY stop_sequence, stop_id, arrival_time, departure_time)
),
segments AS (
    SELECT
        feed_id, from_stop_id, to_stop_id, len(list_distinct(flatten(list(routes)))) AS n_linhas,
        sum(weight) / 365 AS partidas_por_dia,
        sum(weight * secs) FILTER (secs >= 0) / sum(weight) FILTER (secs >= 0) AS run_secs
    FROM hops
    JOIN trips USING (feed_id, trip_id)
    WHERE from_stop_id != to_stop_id AND round(weight, 6) > 0
    GROUP BY feed_id, from_stop_id, to_stop_id
),
places AS (
    SELECT feed_id, stop_id, radians(min(stop_lat)) AS lat, radians(min(stop_lon)) AS lon
    FROM dim_stop
    WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)
    GROUP BY feed_id, stop_id
    HAVING min(stop_lat) = max(stop_lat) AND min(stop_lon) = max(stop_lon)
)
SELECT
    segments.*,
    2 * 6371000 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))
        AS distance_m,
    3.6 * distance_m / nullif(run_secs, 0) AS speed_kmh
FROM segments
LEFT JOIN places a ON a.feed_id = segments.feed_id AND a.stop_id = from_stop_id
LEFT JOIN places b ON b.feed_id = segments.feed_id AND b.stop_id = to_stop_id
