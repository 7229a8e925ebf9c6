-- uses: stg_frequencies
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN start_secs IS NULL OR end_secs IS NULL OR headway_secs IS NULL THEN 'unreadable'
            WHEN headway_secs <= 0 THEN 'no_headway'
            WHEN end_secs < start_secs THEN 'backward'
            ELSE 'sound'
        END AS kind
    FROM stg_frequencies
    WHERE trip_id IS NOT NULL
),
swept AS (
    SELECT
        *,
        max(end_secs) OVER (
            PARTITION BY feed_id, trip_id, kind ORDER BY start_secs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM judged
),
trips AS (
    SELECT
        feed_id, trip_id, count(*) AS n_windows,
        count(*) FILTER (kind = 'unreadable') AS n_unreadable,
        count(*) FILTER (kind = 'no_headway') AS n_no_headway,
        count(*) FILTER (kind = 'backward') AS n_backward,
        sum(if(kind = 'sound', greatest(0, end_secs - greatest(start_secs, reached)), 0))::bigint AS covered_secs,
        sum(if(kind = 'sound', end_secs - start_secs, 0))::bigint AS summed_secs
    FROM swept
    GROUP BY feed_id, trip_id
)
SELECT * EXCLUDE (summed_secs), summed_secs - covered_secs AS overlap_secs
FROM trips
WHERE n_unreadable + n_no_headway + n_backward > 0 OR summed_secs > covered_secs
