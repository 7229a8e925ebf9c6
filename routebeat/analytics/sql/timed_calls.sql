-- uses: stg_stop_times
SELECT DISTINCT
    feed_id, trip_id, stop_id, stop_sequence, arrival_time, departure_time,
    3600::bigint * as_integer(arrives[1]) + 60::bigint * as_integer(arrives[2]) + as_integer(arrives[3]) AS arrival_secs,
    3600::bigint * as_integer(leaves[1]) + 60::bigint * as_integer(leaves[2]) + as_integer(leaves[3]) AS departure_secs
FROM (
    SELECT *, string_split(arrival_time, ':') AS arrives, string_split(departure_time, ':') AS leaves FROM stg_stop_times
)
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
