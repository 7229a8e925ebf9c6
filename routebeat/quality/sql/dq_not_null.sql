-- uses: stg_stop_times, stg_frequencies
WITH cells (feed_id, table_name, column_name, is_null) AS (
    SELECT feed_id, 'stops', 'stop_id', stop_id IS NULL FROM gtfs_stops
    UNION ALL SELECT feed_id, 'routes', 'route_id', route_id IS NULL FROM gtfs_routes
    UNION ALL SELECT feed_id, 'calendar', 'service_id', service_id IS NULL FROM gtfs_calendar
    UNION ALL SELECT feed_id, 'trips', 'trip_id', trip_id IS NULL FROM gtfs_trips
    UNION ALL SELECT feed_id, 'trips', 'route_id', route_id IS NULL FROM gtfs_trips
    UNION ALL SELECT feed_id, 'trips', 'service_id', service_id IS NULL FROM gtfs_trips
    UNION ALL SELECT feed_id, 'stop_times', 'stop_time_id', stop_time_id IS NULL FROM stg_stop_times
    UNION ALL SELECT feed_id, 'stop_times', 'trip_id', trip_id IS NULL FROM stg_stop_times
    UNION ALL SELECT feed_id, 'stop_times', 'stop_id', stop_id IS NULL FROM stg_stop_times
    UNION ALL SELECT feed_id, 'stop_times', 'stop_sequence', stop_sequence IS NULL FROM stg_stop_times
    UNION ALL SELECT feed_id, 'frequencies', 'frequency_id', frequency_id IS NULL FROM stg_frequencies
    UNION ALL SELECT feed_id, 'frequencies', 'trip_id', trip_id IS NULL FROM stg_frequencies
    UNION ALL SELECT feed_id, 'frequencies', 'headway_secs', headway_secs IS NULL FROM stg_frequencies
)
SELECT feed_id, table_name, column_name, count(*) FILTER (is_null) AS failures, count(*) AS n_rows
FROM cells
GROUP BY ALL
HAVING failures > 0
