-- uses: timed_calls, stg_frequencies, service_dates
WITH starts AS (
    SELECT DISTINCT feed_id, trip_id, unnest(range(start_secs, end_secs, headway_secs)) AS start_secs
    FROM stg_frequencies
    SEMI JOIN (
        SELECT feed_id, trip_id FROM gtfs_trips JOIN service_dates USING (feed_id, service_id) WHERE data = '2026-03-02'
    ) USING (feed_id, trip_id)
    WHERE headway_secs > 0 AND start_secs BETWEEN 0 AND 172800 AND end_secs BETWEEN 0 AND 172800
),
calls AS (
    SELECT *, departure_secs - min(departure_secs) OVER (PARTITION BY feed_id, trip_id) AS delay
    FROM timed_calls
    WHERE departure_secs IS NOT NULL
),
times AS (SELECT DISTINCT feed_id, stop_id, start_secs + delay AS secs FROM calls JOIN starts USING (feed_id, trip_id))
SELECT
    feed_id, stop_id, count(*) AS n_times, min(secs) AS first_secs, max(secs) AS last_secs, max(gap) AS max_gap_secs,
    sum(gap ** 2) / (2 * sum(gap)) AS mean_wait_secs
FROM (SELECT *, secs - lag(secs) OVER (PARTITION BY feed_id, stop_id ORDER BY secs) AS gap FROM times)
GROUP BY feed_id, stop_id
