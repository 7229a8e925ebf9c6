-- uses: dim_stop, stop_passages
WITH cells AS (
    SELECT
        feed_id,
        floor((stop_lat::varchar::decimal(18, 6) * 1000000)::bigint / 10000)::int AS cell_lat,
        floor((stop_lon::varchar::decimal(18, 6) * 1000000)::bigint / 10000)::int AS cell_lon,
        count(*) AS n_stops,
        coalesce(sum(n_passagens), 0)::bigint AS peso
    FROM (SELECT DISTINCT feed_id, stop_id, stop_lat, stop_lon FROM dim_stop)
    LEFT JOIN stop_passages USING (feed_id, stop_id)
    WHERE stop_id IS NOT NULL AND stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT *, peso / greatest(1, max(peso) OVER (PARTITION BY feed_id)) AS intensidade FROM cells
