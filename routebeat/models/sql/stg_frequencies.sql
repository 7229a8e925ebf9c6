SELECT
    feed_id, trip_id || '-' || start_time AS frequency_id, trip_id, start_time, end_time,
    as_integer(headway_secs) AS headway_secs,
    3600::bigint * as_integer(starts[1]) + 60::bigint * as_integer(starts[2]) + as_integer(starts[3]) AS start_secs,
    3600::bigint * as_integer(ends[1]) + 60::bigint * as_integer(ends[2]) + as_integer(ends[3]) AS end_secs
FROM (SELECT *, string_split(start_time, ':') AS starts, string_split(end_time, ':') AS ends FROM gtfs_frequencies)
