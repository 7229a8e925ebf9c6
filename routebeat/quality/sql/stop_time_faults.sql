WITH calls AS (
    SELECT
        *,
        string_split(arrival_time, ':') AS a,
        string_split(departure_time, ':') AS d,
        3600::bigint * as_integer(a[1]) + 60::bigint * as_integer(a[2]) + as_integer(a[3]) AS arrival,
        3600::bigint * as_integer(d[1]) + 60::bigint * as_integer(d[2]) + as_integer(d[3]) AS departure
    FROM gtfs_stop_times
)
SELECT
    feed_id,
    count(*) AS n_calls,
    count(*) FILTER ((a IS NULL) != (arrival IS NULL) OR (d IS NULL) != (departure IS NULL)) AS n_unreadable,
    count(*) FILTER (departure < arrival) AS n_backward,
    count(stop_id) FILTER (stop_listed IS NULL) AS n_unknown_stop,
    count(trip_id) FILTER (trip_listed IS NULL) AS n_unknown_trip
FROM calls
LEFT JOIN (SELECT DISTINCT feed_id, stop_id, true AS stop_listed FROM gtfs_stops) USING (feed_id, stop_id)
LEFT JOIN (SELECT DISTINCT feed_id, trip_id, true AS trip_listed FROM gtfs_trips) USING (feed_id, trip_id)
GROUP BY feed_id
