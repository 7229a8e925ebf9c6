WITH listed AS (
    SELECT feed_id, stop_id, true AS found, min(stop_name) AS stop_name FROM gtfs_stops GROUP BY feed_id, stop_id
)
SELECT
    feed_id, stop_id, count(*) AS n_passagens, count(*) - count(coalesce(arrival_time, departure_time)) AS n_untimed,
    coalesce(found, false) AS is_listed, stop_name
FROM gtfs_stop_times
LEFT JOIN listed USING (feed_id, stop_id)
WHERE stop_id IS NOT NULL
GROUP BY ALL
