SELECT
    feed_id, trip_id || '-' || stop_sequence AS stop_time_id, trip_id, stop_id,
    as_integer(stop_sequence) AS stop_sequence, arrival_time, departure_time
FROM gtfs_stop_times
