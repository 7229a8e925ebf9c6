-- uses: dim_stop, stop_passages
WITH located AS (
    SELECT DISTINCT feed_id, stop_id, stop_name, stop_lat, stop_lon, coalesce(n_passagens, 0) AS n_passagens
    FROM dim_stop
    LEFT JOIN stop_passages USING (feed_id, stop_id)
    WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
)
SELECT
    feed_id,
    (row_number() OVER (PARTITION BY feed_id ORDER BY n_passagens DESC, stop_id, stop_name, stop_lat, stop_lon))::int
        AS rank_no,
    * EXCLUDE (feed_id),
    n_passagens / greatest(1, max(n_passagens) OVER (PARTITION BY feed_id)) AS intensidade
FROM located
QUALIFY rank_no <= 1500
