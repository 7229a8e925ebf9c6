SELECT feed_id, 'stops' AS table_name, stop_id AS key_value, to_json(raw)::varchar AS cells FROM gtfs_stops AS raw
UNION ALL
SELECT feed_id, 'routes', route_id, to_json(raw)::varchar FROM gtfs_routes AS raw
UNION ALL
SELECT feed_id, 'trips', trip_id, to_json(raw)::varchar FROM gtfs_trips AS raw
UNION ALL
SELECT feed_id, 'stop_times', trip_id || '-' || stop_sequence, to_json(raw)::varchar FROM gtfs_stop_times AS raw
UNION ALL
SELECT feed_id, 'calendar', service_id, to_json(raw)::varchar FROM gtfs_calendar AS raw
UNION ALL
SELECT feed_id, 'frequencies', trip_id || '-' || start_time, to_json(raw)::varchar FROM gtfs_frequencies AS raw
